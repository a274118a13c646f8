"""Training-data operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pedalwise.llm import bpe, chat, contamination, language, licences, repeats, similarity, toxicity, url_rules, vectors

ODD_TEXTS = [None, "", " \n\t", "one", "one two three", "Ünï çødé 😀 " * 5, "aaaa " * 400]


def sentences(seed, n):
    rng = random.Random(seed)
    return [" ".join(rng.choice(["red", "sea", "map", "old", "sun", "key", "fig", "oak"]) + str(rng.randrange(40)) for _ in range(60))
            for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    base = sentences(1, 12)
    near = [" ".join(w if i != 7 * k % 60 else "changed" for i, w in enumerate(t.split())) for k, t in enumerate(base[:8])]
    shared = [base[0][:200] + " " + t for t in sentences(2, 4)]
    texts = ODD_TEXTS + base + near + base[:3] + shared
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, count string, n int")


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


def groups_by_all_pairs(documents):
    """The size of each document's shingle set and its group, found by comparing all pairs."""
    sets = {}
    for i, text in texts_of(documents).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups_equal_all_pairs(documents):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(documents).collect()}
    assert got == groups_by_all_pairs(documents)


def test_texts_cut_to_three_quarters_still_link(spark):
    """Made-up texts of all sizes, each beside parts of it that are just similar enough, or just not."""
    texts = []
    for size in (3, 4, 6, 9, 13, 24, 63, 64, 65, 100, 163, 404):
        words = [f"w{size}x{k}" for k in range(size + 4)]
        edge = -(-3 * size // 4) + 4
        texts += [" ".join(words), " ".join(words[-edge:]), " ".join(words[:edge - 1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs).collect()}
    assert got == groups_by_all_pairs(docs)


def test_copies_of_one_text_are_not_compared(spark, monkeypatch):
    compared, similar_pairs = [], similarity.similar_pairs
    monkeypatch.setattr(similarity, "similar_pairs", lambda pairs, docs: compared.append(pairs.count()) or similar_pairs(pairs, docs))
    docs = spark.range(30).selectExpr("id as doc_id", "'one text of seven words for all' as text")
    assert {r.component_id for r in similarity.similar_groups(docs).collect()} == {0}
    assert sum(compared) == 0


def test_repeated_rows_stay_once(spark):
    one, other = sentences(9, 2)
    docs = spark.createDataFrame([(1, one), (1, one), (2, other), (3, one)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 2]


def test_repeats_equal_brute_force(documents):
    texts = {i: t.encode() for i, t in texts_of(documents).items()}
    first, want = {}, {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 99):
            first.setdefault(texts[i][k:k + 100], (i, k))
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 99):
            if first[text[k:k + 100]] != (i, k):
                gone[k:k + 100] = True
        want[i] = bytes(b for b, g in zip(text, gone) if not g)
    out = repeats.remove_repeats(documents)
    assert out.columns == [c for c in documents.columns if c != "text"] + ["text", "repeats"]
    assert {r.doc_id: bytes(r.repeats.kept) for r in out.collect()} == want


def test_repeats_with_common_anchors_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_ANCHOR", 1)
    test_repeats_equal_brute_force(documents)


def test_a_common_phrase_is_cut_only_with_repeated_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_ANCHOR", 5)
    phrase = "Read more about this on our pages, every day. "
    texts = [phrase + t[:54] for t in [*sentences(8, 20), sentences(8, 1)[0]]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    left = {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()}
    assert left == dict(enumerate(texts)) | {20: ""}


def test_tokens_equal_the_tokenizers_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, vocabulary = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    decoded = bpe.decode_tokens(bpe.encode_texts(documents, vocabulary), vocabulary)
    for row in decoded.collect():
        ids = own.encode(texts_of(documents)[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.text == own.decode(ids, skip_special_tokens=False)


def test_links_of_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    rows = [(i, [float(x) for x in base[i % 30] + 0.05 * rng.normal(size=16)], i % 2) for i in range(90)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, [], 0)]
    got = {r.vec_id: r.n_links for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    real = [(i, np.array(v, np.float32).astype(float), k) for i, v, k in rows[:90]]
    want = {i: sum(j != i and k == m and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93 for j, w, m in real) for i, v, k in real}
    assert got == want | {i: 0 for i in range(100, 105)}


def test_no_link_is_missed_in_large_labels(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(3000, 24))
    base[:1500] = base[:6].repeat(250, 0) + 0.5 * base[:1500]
    # Each vector has a partner close to the threshold.
    both = np.concatenate([base, base + 0.38 * rng.normal(size=base.shape)]).astype(np.float32)
    rows = [(i, v.tolist(), i % 3000 // 2999) for i, v in enumerate(both)]
    got = {r.vec_id: r.n_links for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = both / np.linalg.norm(both.astype(float), axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert got == dict(enumerate((near.sum(1) - 1).tolist()))


def test_contamination_marks_whole_windows_only(spark, documents):
    words = texts_of(documents)[8].split()
    items = spark.createDataFrame([(1, " ".join(words[5:20])), (2, " ".join(words[:12]) + " other"), (3, None), (4, "!?")], "item_id long, text string")
    got = {r.doc_id: r for r in contamination.judge_documents(documents, items).collect()}
    assert (got[8].n_hit, got[8].item_ids, got[8].contaminated) == (15, [1], True)
    assert (got[0].n_words, got[0].n_hit, got[0].contaminated) == (0, 0, False)


@pytest.mark.parametrize("window_tokens", [12, 60, 2048])
def test_chat_windows_read_back_whole(spark, window_tokens):
    rng = random.Random(5)
    tricky = ["<|end|>", "\\", "<\\|", "<|turn|>user<|text|>", "a b c", "\n", "long " * 30]
    rows = [(c, t, "system" if t == 0 and c % 2 else rng.choice(["user", "assistant"]), "".join(rng.choices(tricky, k=rng.randrange(4))))
            for c in range(12) for t in range(9)] + [(50, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in chat.read_windows(chat.format_windows(turns, window_tokens, window_tokens // 4)).collect()}
    for conv in {r[0] for r in rows}:
        want = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in back[conv].turns] == want
        assert list(back[conv].targets) == [text for role, text in want if role == "assistant"]


def test_windows_keep_their_budget_and_are_well_filled(spark):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(6)
    prose = "we walked along the river and talked about the weather until the evening came".split()
    # Made-up chats: many short turns, turns of a few lines, turns of about half a window, and one mixture.
    sizes = {1: [1] * 3000, 2: [rng.randrange(20, 150) for _ in range(200)], 3: [900] * 9, 4: [rng.choice([1, 50, 400, 1200]) for _ in range(80)]}
    rows = [(c, t, "system" if t == 0 and c == 2 else ["user", "assistant"][t % 2], " ".join(rng.choices(prose, k=n)))
            for c, turns in sizes.items() for t, n in enumerate(turns)]
    windows = (chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
               .withColumn("estimate", chat.count_tokens(F.col("formatted"))).orderBy("conv_id", "window_no").collect())
    assert max(len(own.encode(w.formatted, add_special_tokens=False).ids) for w in windows) <= chat.WINDOW_TOKENS
    assert max(w.estimate for w in windows) <= chat.WINDOW_TOKENS
    for conv in (1, 2):
        assert np.mean([w.estimate for w in windows if w.conv_id == conv][:-1]) > 0.8 * chat.WINDOW_TOKENS


def test_long_words_and_unspaced_scripts_count_as_many_tokens(spark):
    texts = spark.createDataFrame([(1, "漢字" * 500), (2, "a" * 400), (3, "one two, 3")], "id long, text string")
    assert {r.id: r.n for r in texts.select("id", chat.count_tokens(F.col("text")).alias("n")).collect()} == {1: 1000, 2: 100, 3: 4}


def test_the_longest_url_rule_decides(spark):
    urls = ["https://a.EXAMPLE.org/es/1", "https://example.org/x", "http://b.com/de/", "no url", None, "https://notexample.org/es/", "x://c.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES + [("com/*/private/", "block")], "rule string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("org/", "allow"), 2: ("com/de/", "block"), 3: (None, "allow"),
                   4: (None, "allow"), 5: ("org/", "allow"), 6: (None, "allow")}


@pytest.mark.parametrize("text, names", [
    ("GNU General Public License version 3.0 or (at your option) any later version", ["GPL-3.0-or-later"]),
    ("Creative Commons Attribution NonCommercial ShareAlike 4.0 International Public License", ["CC-BY-NC-SA-4.0"]),
    ("The source code of this library and all of its examples and tests is released under the MIT license.", ["MIT"]),
])
def test_long_titles_and_declarations_name_their_licences(spark, text, names):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licences.find_licences(docs).first().licences == names


def test_licences_are_named(spark):
    rows = [(1, "Intro.\nReleased under the MIT License.\nMore."), (2, "See the MIT page."), (3, None)]
    got = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: [], 3: []}


@pytest.mark.parametrize("text, names", [
    ("This project is licensed under the MIT License - see the LICENSE.md file for details.", ["MIT"]),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("MIT License\n\nCopyright (c) 2020 Example Works", ["MIT"]),
    ("Distributed under the Boost Software License, Version 1.0. (See the file LICENSE_1_0.txt)", ["BSL-1.0"]),
    ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is here", ["EPL-2.0"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
    ("Released under the GPL 3.0 and nothing else.", ["GPL-3.0"]),
    ("He lost his driving license.\nMitten license\nThe MIT is a school.", []),
])
def test_usual_declarations_name_their_licences(spark, text, names):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licences.find_licences(docs).first().licences == names


MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """3. Neither the name of Example Works nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific
   prior written permission.
"""
BSD_ADVERT = """3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software of Example Works.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
APACHE = """# Copyright 2020 Example Works
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""


def gnu(kind, version, stop=":", comma=","):
    return f"""Copyright (C) 2020 Example Works
This program is free software{stop} you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation{comma} either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful."""


def test_standard_notices_are_named(spark):
    notices = [
        (MIT_GRANT, "MIT"), (BSD_GRANT + BSD_END, "BSD-2-Clause"), (BSD_GRANT + BSD_NAMES + BSD_END, "BSD-3-Clause"),
        (BSD_GRANT + BSD_ADVERT + BSD_NAMES + BSD_END, "BSD-4-Clause"), (ISC_GRANT + ".", "0BSD"),
        (ISC_GRANT + ", provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
        (APACHE, "Apache-2.0"), (MPL, "MPL-2.0"), (gnu("", 3), "GPL-3.0-or-later"), (gnu("", 2, ";", ";"), "GPL-2.0-or-later"),
        (gnu("Lesser ", "2.1", ";", ";"), "LGPL-2.1-or-later"), (gnu("Lesser ", 3), "LGPL-3.0-or-later"), (gnu("Affero ", 3), "AGPL-3.0-or-later"),
        (gnu("", 3).replace("either ", "").replace(", or\n(at your option) any later version", ""), "GPL-3.0"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("To the extent possible under law, Example Works has waived all copyright and related or neighboring rights to Maps.", "CC0-1.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("This work is licensed under CC BY-NC-ND 3.0\nMore", "CC-BY-NC-ND-3.0"),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later\n", "LGPL-2.1-or-later"), ("Licensed under the GNU GPL v3.0.", "GPL-3.0"),
    ]
    # Every name that a licence has, by its identifier.
    notices += [(f"Title\nSPDX-License-Identifier: {name}\nText", name) for name in licences.NAMES]
    rows = [(i, text) for i, (text, _) in enumerate(notices)]
    got = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {notices[i][0]: found for i, found in got.items()} == {text: [name] for text, name in notices}


def test_language_and_toxicity_hold_on_unseen_documents(spark, data_root):
    told = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    assert told.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scored = toxicity.document_toxicity(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9


def test_a_rare_language_stays_known_beside_a_large_one(spark):
    letters = np.random.default_rng(6).integers(97, 123, (60_000, 8), np.uint8)
    large = " ".join(bytes(word).decode() for word in letters)
    texts = spark.createDataFrame([(1, large, "aa"), (2, large, "aa"), (3, "καλημερα κοσμε", "bb")], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "κοσμε"), (2, "καλημερες"), (3, large[:50]), (4, "..."), (4, None)], "doc_id long, text string")
    told = language.tell_languages(asked, *language.learn_languages(texts)).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in told) == [(1, "bb"), (2, "bb"), (3, "aa"), (4, "und"), (4, "und")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    assert similarity.similar_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert language.tell_languages(none, *language.learn_languages(none)).count() == 0
    assert toxicity.score_texts(none, toxicity.learn_from(none, none)).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert contamination.judge_documents(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_hash_of_digest_is_plain_sha256(spark):
    row = chat.conversation_digests(spark.createDataFrame([(1, 0, "assistant", "é<|")], "conv_id long, turn long, role string, text string")).first()
    assert row.loss_sha256 == hashlib.sha256("é<|".encode()).hexdigest()

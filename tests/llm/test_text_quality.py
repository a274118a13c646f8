"""Counts of the quality rules against plain Python, and verdicts on made-up texts."""

import random
import re
from collections import Counter

from pedalwise.llm.text_quality import judge_texts, learn_references


def prose(seed, n=200):
    rng = random.Random(seed)
    words = ["the", "of", "and", "to", "a", "in"] * 4 + [a + b for a in ("sun", "map", "tree", "old") for b in ("s", "ing", "er", "ly")]
    return " ".join(rng.choice(words) for _ in range(n)) + "."


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_counts_and_verdicts(spark):
    texts = [None, "", " \n\n ", "one two", "a b c d e a b c d e", "é 漢字 😀 # | <b>\nx\nx\n x\n\nx", "ab " * 3000, *map(prose, range(30)), prose(1, 30_000)]
    strange = [" ".join(w + "###" for w in prose(50).split()), " ".join(f"zq{i}xv" for i in range(300))]
    rows = [(i, "en" if i % 5 else None, t, 0, "x") for i, t in enumerate(texts)] + [(100 + i, "en", t, 0, "x") for i, t in enumerate(strange)]
    rows += [(200, "other", prose(60), 0, "x"), (7, "en", texts[7], 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, count int, word string")
    references = learn_references(docs.where("lang = 'en' or lang is null"))
    got = judge_texts(docs, references).collect()
    said = {r[0]: r[2] or "" for r in rows}
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counted(said[r.doc_id])
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {r.doc_id for r in got if not r.base_failed} - {100, 101}


def test_without_documents_or_languages(spark):
    docs = spark.createDataFrame([(1, None, prose(1))], "doc_id long, lang string, text string")
    assert learn_references(docs.limit(0)).langs == []
    assert judge_texts(docs.limit(0), learn_references(docs)).count() == 0
    row = judge_texts(docs, learn_references(docs)).first()
    assert row.n_words == 200 and row.kept

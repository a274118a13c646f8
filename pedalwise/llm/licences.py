"""Recognise licence notices inside documents.

Texts are cut into sentences, each sentence is brought to a plain form and looked up among
known licence sentences, and the identifiers found, in order, are matched against the rules
of each licence. A rule names sentences that follow each other; other sentences may stand
between them.

Known notices pass through the same cut as the documents. How lines are wrapped or marked as
comments makes no difference, and a notice may begin or end at any line of a sentence.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A sentence ends at its stop or at a line without letters and digits. Neither "v. 2.0" nor
#: "License-Identifier: MIT" is cut.
SENTENCE_END = r"(?<=[.!?:;])(?<!\bv\.)(?<!identifier:)\s+|\n[^\p{L}\p{N}]*\n"

#: How texts put themselves under a licence that they only name.
DECLARED = (r"(?:spdx license identifier|(?:(?:this|the) .+? (?:is|are) )?(?:made |dual )?"
            r"(?:released|licensed|distributed|available|published) under (?:either of )?(?:the |a |an )?(?:terms of (?:either of )?(?:the )?)?)")


def _version(major: int, minor: int) -> str:
    return rf"(?: version | v ?| ){major}" + (rf" {minor}" if minor else r"(?: 0)?")


def _names() -> dict[str, str]:
    """The names that licences go by, as patterns of plain words."""
    names = {
        "MIT": r"(?:mit|expat)(?: license)?",
        "ISC": r"isc(?: license)?",
        "0BSD": r"(?:0bsd|(?:bsd )?zero clause bsd)(?: license)?",
        "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?",
        "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?",
        "Apache-2.0": rf"apache(?: software)?(?: license)?{_version(2, 0)}(?: license)?",
        "MPL-2.0": rf"(?:mozilla public license|mpl){_version(2, 0)}",
        "BSL-1.0": rf"(?:boost(?: software)? license|bsl){_version(1, 0)}",
        "EPL-1.0": rf"(?:eclipse public license|epl){_version(1, 0)}",
        "EPL-2.0": rf"(?:eclipse public license|epl){_version(2, 0)}",
        "Unlicense": r"unlicense",
        "CC0-1.0": r"(?:creative commons )?(?:cc0|cc zero)(?: 1 0)?(?: universal)?(?: license| public domain dedication)?",
    }
    gnu = {"GPL": ("", [(2, 0), (3, 0)]), "LGPL": ("lesser ", [(2, 1), (3, 0)]), "AGPL": ("affero ", [(3, 0)])}
    for short, (kind, versions) in gnu.items():
        for major, minor in versions:
            name = rf"(?:(?:gnu )?{kind}general public license|(?:gnu )?{short.lower()})(?: {short.lower()})?{_version(major, minor)}"
            names[f"{short}-{major}.{minor}"] = name + "(?: only)?"
            names[f"{short}-{major}.{minor}-or-later"] = name + "(?: or(?: at your option)? (?:any )?later(?: version)?)"
    terms = {"NC": "non ?commercial", "SA": "share ?alike", "ND": "no ?deriv(?:ative)?s"}
    for kinds, version in product([(), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")], ["1.0", "2.0", "2.5", "3.0", "4.0"]):
        short, full = " ".join(("cc", "by", *kinds)).lower(), " ".join(("attribution", *(terms[k] for k in kinds)))
        names["-".join(("CC-BY", *kinds, version))] = (
            rf"(?:{short}|(?:creative commons )?{full}) {version.replace('.', ' ')}(?: (?:international|unported|generic))?(?: public)?(?: license)?")
    return names


def _gnu_grants() -> dict[str, str]:
    """The grants of the GNU licences, with the stops of their older and newer forms."""
    kinds = {"gpl-2": "", "gpl-3": "", "lgpl-2.1": "Lesser ", "lgpl-3": "Lesser ", "agpl-3": "Affero "}
    grants = {}
    for (name, kind), (form, stop) in product(kinds.items(), [("", ","), ("-cut", ";")]):
        version, terms = name.split("-")[1], f"you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License"
        by = "as published by the Free Software Foundation"
        grants[f"{name}-grant{form}"] = f"{terms} {by}{stop} either version {version} of the License, or (at your option) any later version."
        grants[f"{name}-only{form}"] = f"{terms} {by}{stop} version {version} of the License."
        grants[f"{name}-only-short"] = f"{terms} version {version} {by}."
    return grants


NAMES = _names()
#: Names that a declaration lists before the one looked for.
LISTED = rf"(?:(?:{'|'.join(NAMES.values())})(?: and or| or| and| with)?(?: the| a)? )*"
OR_LATER = "(?: 0)? or (?:at your option )?(?:any )?later"


def _named(words: str) -> str:
    """A line that declares the licence, whatever follows, or that is a title with its name."""
    return rf"^ ?(?:{DECLARED} ?{LISTED}(?:{words})\b(?!{OR_LATER})|(?=[^\n]*license)(?:the )?(?:{words})(?: mit| isc)? ?$)"


#: Known sentences of licence texts and notices. <> stands for any words. An entry of several
#: sentences is found where they follow each other.
NOTICES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
                 "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
                 "persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
                  "the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-old": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                     "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-names": "Neither the name of <> may be used to endorse or promote products derived from this software without specific prior "
                 "written permission.",
    "bsd-names-short": "The name of <> may not be used to endorse or promote products derived from this software without specific prior "
                       "written permission.",
    "bsd-disclaimer": "This software is provided by <> \"as is\" and any express or implied warranties, including, but not limited to, <> "
                      "are disclaimed.",
    "apache-2-terms": "you may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at",
    "apache-2-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-address-safe": "https://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc0-waiver": "To the extent possible under law, <> waived all copyright and related or neighboring rights to <>.",
    "cc0-title": "CC0 1.0 Universal",
    **_gnu_grants(),
}

#: What a document has to say, sentence after sentence, to be under a licence. A sentence with
#: ! must not stand between its neighbours.
RULES = [
    *((name, [f"{name.lower()}-name"]) for name in NAMES),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-old"]),
    ("0BSD", ["0bsd-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "!bsd-advert", "!bsd-names", "!bsd-names-short", "bsd-disclaimer"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "!bsd-advert", "!bsd-disclaimer", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "!bsd-advert", "!bsd-disclaimer", "bsd-names-short"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "!bsd-disclaimer", "bsd-advert"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-terms", "apache-2-copy", "apache-2-address"]),
    ("Apache-2.0", ["apache-2-terms", "apache-2-copy", "apache-2-address-safe"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-title"]),
    *((f"{short}-{version}{later}", [f"{short.lower()}-{version.removesuffix('.0')}-{sentence}"])
      for short, version in [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]
      for later, sentence in [("", "title"), ("-or-later", "grant"), ("-or-later", "grant-cut"), ("", "only"), ("", "only-cut"), ("", "only-short")]),
]


def plain(sentence: Column) -> Column:
    """One space for everything but letters, digits and ends of lines."""
    return F.regexp_replace(sentence, r"[^\p{L}\p{N}\n]+", " ")


def known_sentences() -> tuple[dict[str, str], dict[str, list[str]]]:
    """The pattern of each single known sentence, and the sentences that each notice consists of."""
    patterns = {f"{name.lower()}-name": _named(words) for name, words in NAMES.items()}
    parts, named = {name: [name] for name in patterns}, {}
    ascii_end = SENTENCE_END.replace(r"\p{L}\p{N}", "a-z0-9")
    for name, text in NOTICES.items():
        cut = [re.sub(r"[^a-z0-9<>]+", " ", s).strip().replace("<>", ".+?") for s in re.split(ascii_end, text.lower())]
        parts[name] = [named.setdefault(s, name if len(cut) == 1 else f"{name}-{i}") for i, s in enumerate(cut, 1)]
    return patterns | {name: f"^ ?(?:{s}) ?$" for s, name in named.items()}, parts


def _order(rule: list[str], parts: dict[str, list[str]]) -> str:
    """A pattern for the sentences of a rule in a list that has a space on both sides of each."""
    out, barred = "", []
    for name in rule:
        if name.startswith("!"):
            barred += parts[name[1:]]
            continue
        for part in parts[name]:
            between = f"(?:(?! (?:{'|'.join(map(re.escape, barred))}) ).)*" if barred else ".*"
            out, barred = out + (between if out else "") + f" {re.escape(part)} ", []
    return out


def find_licences(documents: DataFrame) -> DataFrame:
    """Per document row: doc_id, licences (names in alphabetical order) and sentences (the
    licence sentences found, with their number in the text, from 0).

    documents: doc_id, text; other columns are ignored. Null and empty texts have none.
    """
    patterns, parts = known_sentences()
    wrapped = {name: "(?ms)" + words.replace(" ?", r"\s*").replace(" ", r"\s+") for name, words in patterns.items()}
    # Most sentences are none of these, which one look at the beginnings of their lines shows.
    begins = {r"\s+".join(words.removeprefix("^ ?(?:").removesuffix(") ?$").split(" ")[:3])
              for name, words in patterns.items() if not name.endswith("-name")}
    title = r"[^\n]*license"
    begins = "(?ms)^ ?(?:" + "|".join(sorted(begins)) + "|" + DECLARED.replace(" ", r"\s+") + "|" + title + ")"
    sentences = F.split(F.lower(F.coalesce("text", F.lit(""))), SENTENCE_END)
    numbered = F.transform(sentences, lambda s, i: F.struct(i.alias("number"), plain(s).alias("words")))
    likely = documents.select("doc_id", F.filter(numbered, lambda s: s["words"].rlike(begins)).alias("likely"))

    def name(s: Column) -> Column:
        fits = F.array(*[F.when(s["words"].rlike(words), F.lit(known)) for known, words in wrapped.items()])
        return F.transform(F.array_compact(fits), lambda known: F.struct(s["number"].alias("number"), known.alias("sentence")))

    found = likely.select("doc_id", F.flatten(F.transform("likely", name)).alias("sentences"))
    order = F.concat(F.lit(" "), F.array_join(F.col("sentences.sentence"), "  "), F.lit(" "))
    fits = [F.when(order.rlike(_order(rule, parts)), F.lit(licence)) for licence, rule in RULES]
    return found.select("doc_id", F.array_sort(F.array_distinct(F.array_compact(F.array(*fits)))).alias("licences"), "sentences")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document declares."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))

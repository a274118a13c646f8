"""Keep documents whose letters and words are distributed like those of their language.

For each language two histograms over all its documents serve as references: how often signs of
each kind occur (small and capital letters, digits, spaces, punctuation, other symbols), and how
often each of its most common words does. A document is compared with both by the Jensen-Shannon
distance, which is 0 for equal distributions and 1 for disjoint ones, and is rejected when it is
far from every language in either. Short texts scatter widely around any reference, so a
comparison only counts from a minimum length on. Fixed rules come first: a document of a few
words, or one that mostly repeats itself, is rejected whatever its distributions.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.llm.scratch import Scratch
from pedalwise.llm.text_bytes import mix, rolling_sums, runs, span_hashes, text_groups, text_of

WINDOW_WORDS = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
SYMBOLS = b"#*$%&|<>"
#: A reference knows so many words of its language; languages beyond the most frequent ones have none.
COMMON_WORDS, LANGUAGES = 200, 100
#: Documents this far from every reference are rejected, if they have so many signs or words.
MOST_SIGN_DISTANCE, LEAST_SIGNS = 0.3, 200
MOST_WORD_DISTANCE, LEAST_COMPARED_WORDS = 0.55, 50

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


#: Small and capital letters, digits, blanks and punctuation; other ASCII signs and all others are two more kinds.
KINDS = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t\n\x0b\x0c\r", ".,;:!?'\"()-", "", ""]


def _sign_kinds() -> np.ndarray:
    """The kind of sign that each first byte of a character opens; later bytes of it are no sign (-1)."""
    kinds = np.full(256, len(KINDS) - 2)
    for kind, signs in enumerate(KINDS):
        kinds[list(signs.encode())] = kind
    kinds[0x80:0xC0], kinds[0xC0:] = -1, len(KINDS) - 1
    return kinds


SIGN_KINDS = _sign_kinds()


class References(NamedTuple):
    """Histograms by language: shares of the kinds of signs, and of the common words with the rest last."""

    langs: list[str]
    signs: list[np.ndarray]
    words: list[np.ndarray]  #: hashes of the common words, ascending
    shares: list[np.ndarray]


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start, end and text of every word, and the sums to hash other spans with."""
    starts, ends = runs(~SPACE[data], bounds)
    sums = rolling_sums(data)
    return span_hashes(sums, starts, ends).view(np.int64), starts, ends, text_of(starts, bounds), sums


def _sign_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    kind, texts = SIGN_KINDS[data], len(bounds) - 1
    text = np.repeat(np.arange(texts), np.diff(bounds))
    return np.bincount(text[kind >= 0] * len(KINDS) + kind[kind >= 0], minlength=len(KINDS) * texts).reshape(texts, -1)


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language of signs (by kind, with ``word`` false) and words (by hash), added up for many texts."""
    waiting: dict[str, list[np.ndarray]] = {}
    signs: dict[str, np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, words in waiting.items():
            key, count = np.unique(np.concatenate(words), return_counts=True)
            for is_word, keys, counts in ((True, key, count), (False, np.arange(len(KINDS)), signs[lang])):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array([is_word] * len(keys)), pa.array(keys), pa.array(counts)],
                                                 ["lang", "word", "key", "count"])
        waiting.clear()
        signs.clear()

    for batch, data, bounds in text_groups(batches):
        word, _, _, text, _ = _words(data, bounds)
        by_text = _sign_counts(data, bounds)
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            own = langs == lang
            waiting.setdefault(lang, []).append(word[own[text]])
            signs[lang] = signs.get(lang, 0) + by_text[own].sum(0)
        if sum(len(w) for words in waiting.values() for w in words) > 4_000_000:
            yield from counted()
    yield from counted()


def learn_references(documents: DataFrame) -> References:
    """Histograms over the whole texts of all documents (lang, text) that name a language."""
    with Scratch(documents.sparkSession, "quality-references") as scratch:
        counts = scratch.keep(
            documents.where("lang is not null").select("lang", "text")
            .mapInArrow(_count_parts, "lang string, word boolean, key long, count long")
            .groupBy("lang", "word", "key").agg(F.sum("count").alias("count")))
        largest = counts.where("word").groupBy("lang").agg(F.sum("count").alias("total")).orderBy(F.desc("total"), "lang").limit(LANGUAGES)
        most = Window.partitionBy("lang", "word").orderBy(F.desc("count"), "key")
        rows = (counts.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= COMMON_WORDS)
                .join(F.broadcast(largest), "lang").select("lang", "word", "key", "count", "total").toPandas())
    langs, signs, words, shares = [], [], [], []
    for lang, own in rows.sort_values("key").groupby("lang"):
        sign, word = own[~own["word"]], own[own["word"]]
        known = word["count"].to_numpy() / own["total"].iloc[0]
        langs.append(lang)
        signs.append(np.bincount(sign["key"], sign["count"], len(KINDS)) / sign["count"].sum())
        words.append(word["key"].to_numpy())
        shares.append(np.append(known, max(0.0, 1 - known.sum())))
    return References(langs, signs, words, shares)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance, from 0 to 1, of each row of counts to a distribution."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = np.where(p > 0, p * np.log2(p / middle), 0).sum(1) + np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(1)
    return np.sqrt(np.clip(apart / 2, 0, 1))


def repeated_words(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words stand in a window of five that their text has twice or more."""
    first = np.flatnonzero(text[WINDOW_WORDS - 1:] == text[:len(text) - WINDOW_WORDS + 1]) if len(text) >= WINDOW_WORDS else np.zeros(0, int)
    weights = mix(np.arange(1, WINDOW_WORDS + 1, dtype=np.uint64))
    window = mix(sum(word.view(np.uint64)[first + k] * weights[k] for k in range(WINDOW_WORDS)))
    order = np.lexsort((window, text[first]))
    as_next = (window[order][1:] == window[order][:-1]) & (text[first][order][1:] == text[first][order][:-1])
    twice = first[order[np.append(as_next, False) | np.append(False, as_next)[:len(order)]]] if len(first) else first
    change = np.zeros(len(text) + 1, int)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + WINDOW_WORDS, -1)
    return np.cumsum(change)[:-1] > 0


def repeated_lines(data: np.ndarray, bounds: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """How many lines with a word each text has that equal an earlier one."""
    starts, ends = runs(data != 0x0A, bounds)
    words_before = np.concatenate(([0], np.cumsum(~SPACE[data])))
    said = words_before[ends] > words_before[starts]
    starts, ends = starts[said], ends[said]
    lines = np.stack([text_of(starts, bounds), span_hashes(sums, starts, ends).view(np.int64)])
    texts = len(bounds) - 1
    return np.bincount(lines[0], minlength=texts) - np.bincount(np.unique(lines, axis=1)[0], minlength=texts)


def nearest(word: np.ndarray, text: np.ndarray, signs: np.ndarray, references: References) -> tuple[np.ndarray, np.ndarray]:
    """The distance of each text's signs and words to the language whose words are nearest."""
    texts = len(signs)
    by_sign, by_word = np.ones((2, texts, max(len(references.langs), 1)))
    for i, (sign_shares, known, shares) in enumerate(zip(references.signs, references.words, references.shares)):
        at = np.minimum(np.searchsorted(known, word), len(known) - 1)
        at = np.where(known[at] == word, at, len(known))
        counts = np.bincount(text * len(shares) + at, minlength=texts * len(shares)).reshape(texts, -1)
        by_sign[:, i], by_word[:, i] = jensen_shannon(signs, sign_shares), jensen_shannon(counts, shares)
    best = by_word.argmin(1)
    return by_sign.min(1), by_word[np.arange(texts), best]


def judge_texts(documents: DataFrame, references: References) -> DataFrame:
    """One row per document row: doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines that equal an earlier one), n_repeat_words (words in repeated windows of
    five), base_failed (too short, or mostly repetition), sign_distance, word_distance and kept.

    documents: doc_id, lang, text; other columns are ignored. Null and empty texts have no words and
    fail. Repeated rows are judged alike. Documents of a language without reference are not held
    against the others; those that name none are, if there are any references.
    """
    shared = documents.sparkSession.sparkContext.broadcast(references)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_groups(batches):
            word, starts, ends, text, sums = _words(data, bounds)
            texts, signs = len(batch), _sign_counts(data, bounds)
            characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            symbols = np.concatenate(([0], np.cumsum(np.isin(data, list(SYMBOLS)))))
            n_words = np.bincount(text, minlength=texts)
            repeated = np.bincount(text[repeated_words(word, text)], minlength=texts)
            failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
            by_sign, by_word = nearest(word, text, signs, shared.value)
            strange = (((by_sign > MOST_SIGN_DISTANCE) & (signs.sum(1) >= LEAST_SIGNS))
                       | ((by_word > MOST_WORD_DISTANCE) & (n_words >= LEAST_COMPARED_WORDS)))
            langs = shared.value.langs
            comparable = np.array([lang in langs or (lang is None and bool(langs)) for lang in batch.column("lang").to_pylist()])
            columns = {
                "doc_id": batch.column("doc_id"), "n_words": n_words,
                "word_chars": np.bincount(text, characters[ends] - characters[starts], texts).astype(np.int64),
                "n_symbols": symbols[bounds[1:]] - symbols[bounds[:-1]], "n_dup_lines": repeated_lines(data, bounds, sums),
                "n_repeat_words": repeated, "base_failed": failed, "sign_distance": by_sign, "word_distance": by_word,
                "kept": ~failed & ~(strange & comparable)}
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))

    return documents.select("doc_id", "lang", "text").mapInArrow(
        rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, sign_distance double, word_distance double, kept boolean")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like their language, with the counts and distances behind it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_texts(documents, learn_references(documents))

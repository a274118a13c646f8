"""Tell the language of texts, word first, by ever shorter pieces for words not seen before.

A word that was seen in training scores by how often each language uses it. Any other word
scores by its known character n-grams of the greatest length that has some: four characters,
then three, two and one. Counts come from all training texts and stay in a table, however
many there are. Tasks hold the scores of the most frequent words; texts meet those of their
other words in joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.scratch import Scratch
from pedalwise.llm.text_bytes import ragged, rolling_sums, span_hashes, text_groups
from pedalwise.llm.words import Words, find_words

#: Whole words have order 0; the others are lengths of n-grams, in the order in which they are tried.
ORDERS = (0, 4, 3, 2, 1)
#: So many scores of frequent words, over all languages, go to every task; the others are joined.
SHARED_SCORES = 1_000_000
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """One document in three takes no part in training, told by its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def grams(words: Words, sums: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' n-grams (order 0: of the words), and the word that each comes from."""
    if not order:
        return span_hashes(sums, words.start, words.end).view(np.int64), np.arange(len(words.start))
    many = np.maximum(words.end - words.start - order + 1, 0)
    word = np.repeat(np.arange(len(many)), many)
    start = np.arange(len(word)) - np.repeat(np.cumsum(many) - many, many) + words.start[word]
    return span_hashes(sums, start, start + order).view(np.int64), word


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, bounds in text_groups(batches):
        words = find_words(data, bounds)
        sums = rolling_sums(words.points)
        names = batch.column("lang").dictionary_encode()
        lang = names.indices.to_numpy().astype(np.int64)
        for order in ORDERS:
            gram, word = grams(words, sums, order)
            at = np.lexsort((gram, of := lang[words.text[word]]))
            gram, of = gram[at], of[at]
            new = np.flatnonzero(np.concatenate(([True], (gram[1:] != gram[:-1]) | (of[1:] != of[:-1])))[:len(gram)])
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(of[new])), pa.array(np.full(len(new), order, np.int32)), pa.array(gram[new]),
                 pa.array(np.diff(np.append(new, len(gram))))], ["lang", "size", "gram", "count"])


def learn_languages(texts: DataFrame) -> tuple[list[str], DataFrame]:
    """The languages of the texts (text, lang), and all known grams: size, gram, count and scores,
    the log frequency in each language. Rows without a language are left out."""
    with Scratch(texts.sparkSession, "languages") as scratch:
        counts = scratch.keep(texts.where("lang is not null").select("text", "lang")
                              .mapInArrow(_count, "lang string, size int, gram long, count long")
                              .groupBy("lang", "size", "gram").agg(F.sum("count").alias("count")))
        sums = {(r["lang"], r["size"]): r["sum(count)"] for r in counts.groupBy("lang", "size").sum("count").collect()}
        names = sorted({lang for lang, _ in sums})
        by_gram = counts.groupBy("size", "gram").agg(
            F.sum("count").alias("count"),
            F.array(*[F.coalesce(F.sum(F.when(F.col("lang") == name, F.col("count"))), F.lit(0)) + F.lit(0.5) for name in names]).cast("array<double>").alias("scores"))
        by_gram = scratch.keep(by_gram)
        known = {r["size"]: r["count"] for r in by_gram.groupBy("size").count().collect()}
        totals = F.array(*[F.array(*[F.lit(sums.get((name, size), 0) + 0.5 * known.get(size, 0)) for name in names]) for size in range(max(ORDERS) + 1)])
        scores = F.zip_with("scores", F.get(totals, F.col("size")), lambda count, total: F.log(count / total))
        return names, scratch.keep(by_gram.select("size", "gram", "count", scores.alias("scores")), lasting=True)


def score_words(words: DataFrame, model: DataFrame, languages: int, scratch: Scratch) -> DataFrame:
    """word and its log frequency in each language (scores), by the longest pieces that are known.

    words: word (distinct, its code points in 32 bits each). Those without a known piece are left out.
    """

    def pieces(order: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_groups(batches, "word"):
            points, edge = np.frombuffer(data.tobytes(), np.uint32), bounds // 4
            gram, word = grams(Words(points, edge, edge[:-1], edge[1:], np.arange(len(batch))), rolling_sums(points), order)
            yield pa.RecordBatch.from_arrays([batch.column("word").take(pa.array(word)), pa.array(gram)], ["word", "gram"])

    found = []
    for order in ORDERS:
        if words.isEmpty():
            break
        cut = words.mapInArrow(lambda batches, order=order: pieces(order, batches), "word binary, gram long")
        means = F.array(*[F.avg(F.col("scores")[k]) for k in range(languages)])
        found.append(scratch.keep(cut.join(model.where(F.col("size") == order), "gram").groupBy("word").agg(means.alias("scores"))))
        words = scratch.keep(words.join(found[-1], "word", "left_anti"))
    return reduce(DataFrame.union, found) if found else words.withColumn("scores", F.array().cast("array<double>"))


def tell_languages(documents: DataFrame, languages: list[str], model: DataFrame) -> DataFrame:
    """Per document row: doc_id, lang_pred and score, the share of the best language in the
    likelihood of all. Texts that are null or have no letter are ``und`` with score 0, and so
    are all texts if nothing was learned. Other columns are ignored."""
    if not languages:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    frequent = (model.where("size = 0").orderBy(F.desc("count"), "gram").limit(max(SHARED_SCORES // len(languages), 1))
                .select("gram", "scores").toArrow().combine_chunks().sort_by("gram"))
    table = np.array(frequent.column("scores").combine_chunks().flatten()).reshape(-1, len(languages))
    shared = documents.sparkSession.sparkContext.broadcast((frequent.column("gram").to_numpy(), table))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums over the frequent words of each text, and its other words."""
        known, table = shared.value
        for batch, data, bounds in text_groups(batches):
            words = find_words(data, bounds)
            gram = grams(words, rolling_sums(words.points), 0)[0]
            at = np.minimum(np.searchsorted(known, gram), max(len(known) - 1, 0))
            hit = known[at] == gram if len(known) else np.zeros(len(gram), bool)
            total = np.stack([np.bincount(words.text[hit], table[at[hit], k], minlength=len(batch)) for k in range(len(languages))], 1)
            length = (words.end - words.start)[~hit]
            upto = np.concatenate(([0], np.cumsum(4 * length))).astype(np.int32)
            points = np.ascontiguousarray(words.points[ragged(words.start[~hit], length)], np.uint32)
            others = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(upto), pa.py_buffer(points)])
            of = np.concatenate(([0], np.cumsum(np.bincount(words.text[~hit], minlength=len(batch))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.bincount(words.text, minlength=len(batch)) > 0),
                 pa.array(list(total.astype(float)), pa.list_(pa.float64())), pa.ListArray.from_arrays(pa.array(of), others)], ["row", "doc_id", "has_words", "total", "others"])

    with Scratch(documents.sparkSession, "tell-languages") as scratch:
        told = scratch.keep(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                            .mapInArrow(rows, "row long, doc_id long, has_words boolean, total array<double>, others array<binary>"))
        others = told.select("row", F.explode("others").alias("word"))
        scored = score_words(scratch.keep(others.select("word").distinct()), model, len(languages), scratch)
        more = others.join(scored, "word").groupBy("row").agg(F.array(*[F.sum(F.col("scores")[k]) for k in range(len(languages))]).alias("more"))
        total = F.when(F.col("more").isNull(), F.col("total")).otherwise(F.zip_with("total", "more", lambda a, b: a + b))
        sums = told.join(more, "row", "left").select("doc_id", "has_words", total.alias("total")).withColumn("most", F.array_max("total"))
        share = 1 / F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("most")))
        best = F.get(F.array(*map(F.lit, languages)), (F.array_position("total", F.col("most")) - 1).cast("int"))
        return scratch.keep(sums.select("doc_id", F.when(F.col("has_words"), best).otherwise(UNKNOWN).alias("lang_pred"),
                                        F.when(F.col("has_words"), share).otherwise(0.0).alias("score")), lasting=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    told = tell_languages(documents, *learn_languages(documents.where(~held_out(F.col("doc_id")))))
    return told.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

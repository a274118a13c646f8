"""Remove passages that repeat what an earlier document, or the same one, has already said.

A byte goes if a string of 100 bytes that covers it also starts at an earlier position. Strings
with equal 64-bit hashes count as equal; in order of position, all but the first are repeats.

Every 100-byte string has an anchor, the 40 bytes in it with
the smallest hash, so equal strings have equal anchors. Anchors that occur once need no
further look. Strings with the others are first compared within the task that reads them,
which leaves one copy of a passage however often it is repeated, and then brought together
by anchor. Where an anchor is very common, strings are put in order by their hashes instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.llm.bloom import build_filter, may_contain
from pedalwise.llm.scratch import Scratch
from pedalwise.llm.text_bytes import ragged, rolling_sums, runs, span_hashes, text_groups, text_of, window_hashes

MATCH_BYTES = 100
ANCHOR_BYTES = 40
#: Anchors are counted in groups of texts that fit into a processor's cache.
COUNTED_BYTES = 1 << 18
#: So many strings, each of about 130 bytes, are ordered together.
STRINGS_PER_GROUP = 20_000
#: Strings whose anchor occurs more often, as in a common phrase, are compared by their hashes alone.
COMMON_ANCHOR = 2_000


def find_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts of all 100-byte strings, the start of each one's anchor, and the anchors' hashes by start."""
    starts = ragged(bounds[:-1], np.maximum(np.diff(bounds) - MATCH_BYTES + 1, 0))
    if not len(starts):
        return starts, starts, np.zeros(0, np.int64)
    hashes = window_hashes(rolling_sums(data), ANCHOR_BYTES)
    # The lower half holds the place, so that the least key also tells where it is, the first of equals.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach, wanted = 1, MATCH_BYTES - ANCHOR_BYTES + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return starts, (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes.view(np.int64)


def string_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hashes that tell 100-byte strings apart."""
    return span_hashes(rolling_sums(data), starts, starts + MATCH_BYTES).view(np.int64)


def repeated(strings: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each string has an equal one at an earlier position: smaller doc, or same doc and smaller place."""
    out = np.zeros(len(strings), bool)
    _, same, count = np.unique(strings, return_inverse=True, return_counts=True)
    own = np.flatnonzero(count[same] > 1)
    same, doc, place = same[own], doc[own], place[own]
    order = np.lexsort((place, doc, same))
    same, doc, place = same[order], doc[order], place[order]
    first = np.maximum.accumulate(np.where(np.diff(same, prepend=-1) != 0, np.arange(len(same)), 0))
    out[own[order]] = (doc != doc[first]) | (place != place[first])
    return out


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, bounds in text_groups(batches, group_bytes=COUNTED_BYTES):
        _, anchor, hashes = find_anchors(data, bounds)
        found, count = np.unique(hashes[np.unique(anchor)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], ["anchor", "count"])


def _spans(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Spans that cover the strings at the given places; strings one byte apart share a span."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)))[:len(doc)]
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1 if len(doc) else np.zeros(0, int)
    return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(start[new]), pa.array(start[last] + MATCH_BYTES)],
                                      ["doc_id", "start", "end"])


def repeated_spans(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Spans of bytes to remove: doc_id, start, end. Spans of one document may overlap."""
    counts = (documents.select("text").mapInArrow(_count_anchors, "anchor long, count long")
              .groupBy("anchor").agg(F.sum("count").alias("count")).where("count > 1"))
    counts = scratch.keep(counts)
    scratch.release()
    groups = math.ceil((counts.agg(F.sum("count")).first()[0] or 0) / STRINGS_PER_GROUP) or 1
    shared = documents.sparkSession.sparkContext.broadcast(build_filter(counts.select("anchor")))
    often = documents.sparkSession.sparkContext.broadcast(build_filter(counts.where(F.col("count") > COMMON_ANCHOR).select("anchor")))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of strings with the same anchor and their bytes. Strings with an earlier copy in this
        task come without anchor and bytes, and those with a common anchor one by one with their hash."""
        for batch, data, bounds in text_groups(batches):
            ids = batch.column("doc_id").to_numpy()
            starts, anchor, hashes = find_anchors(data, bounds)
            places, at = np.unique(anchor, return_inverse=True)
            open_strings = may_contain(shared.value, hashes[places])[at]
            starts, anchor = starts[open_strings], anchor[open_strings]
            if not len(starts):
                continue
            text = text_of(starts, bounds)
            string = string_hashes(data, starts)
            gone = repeated(string, ids[text], starts - bounds[text])
            common = may_contain(often.value, hashes[places])[at][open_strings] & ~gone
            kind = np.where(gone, -2, np.where(common, -1, anchor))
            opens = np.flatnonzero(common | (np.diff(kind, prepend=-3) != 0) | (np.diff(starts, prepend=-2) != 1)
                                   | (np.diff(text, prepend=-1) != 0))
            many = np.diff(np.append(opens, len(starts)))
            gone, common, first = gone[opens], common[opens], starts[opens]
            sent = np.where(gone | common, 0, many + MATCH_BYTES - 1)
            upto = np.concatenate(([0], np.cumsum(sent))).astype(np.int32)
            body = pa.Array.from_buffers(pa.binary(), len(opens), [None, pa.py_buffer(upto), pa.py_buffer(data[ragged(first, sent)])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[anchor[opens]], mask=gone | common), pa.array(string[opens], mask=~common),
                 pa.array(ids[text[opens]]), pa.array(first - bounds[text[opens]]), pa.array(many), body],
                ["anchor", "string", "doc_id", "start", "many", "bytes"])

    def compare(rows: pa.Table) -> pa.Table:
        doc, start, many = (rows.column(c).to_numpy() for c in ("doc_id", "start", "many"))
        parts = list(text_groups(iter(rows.select(["bytes"]).to_batches()), "bytes", 1 << 40))
        data = np.concatenate([p[1] for p in parts])
        length = np.concatenate([np.diff(p[2]) for p in parts])
        row, nr = np.repeat(np.arange(len(doc)), many), ragged(np.zeros(len(many), np.int64), many)
        doc, start = doc[row], start[row] + nr
        gone = repeated(string_hashes(data, (np.cumsum(length) - length)[row] + nr), doc, start)
        return pa.Table.from_batches([_spans(doc[gone], start[gone])])

    sent = scratch.keep(documents.select("doc_id", "text").mapInArrow(
        strings, "anchor long, string long, doc_id long, start long, many long, bytes binary"))
    known = sent.where("anchor is null and string is null").select("doc_id", "start", (F.col("start") + F.col("many") + MATCH_BYTES - 1).alias("end"))
    met = (sent.where("anchor is not null").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("nr"))
           .applyInArrow(compare, "doc_id long, start long, end long"))
    # Each group of texts has left one copy of a common string, so these rows are few and narrow.
    in_order = Window.partitionBy("string").orderBy("doc_id", "start")
    later = (sent.where("string is not null").withColumn("place", F.rank().over(in_order)).where("place > 1")
             .select("doc_id", "start", (F.col("start") + MATCH_BYTES).alias("end")))
    return scratch.keep(known.union(met).union(later))


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Take the spans of each row (row, text, spans) out of its text."""
    for rows, data, bounds in text_groups(iter([batch])):
        spans = rows.column("spans")
        of = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
        flat = spans.flatten()
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, flat.field("start").to_numpy() + bounds[of], 1)
        np.add.at(edge, flat.field("end").to_numpy() + bounds[of], -1)
        gone = np.cumsum(edge)[:-1] > 0
        first, _ = runs(gone, bounds)
        upto = np.concatenate(([0], np.cumsum(~gone)))[bounds]
        kept = data[~gone].tobytes()
        parts = [kept[a:b] for a, b in zip(upto, upto[1:])]
        repeats = pa.StructArray.from_arrays(
            [pa.array(parts, pa.binary()), pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(upto)),
             pa.array(np.bincount(text_of(first, bounds), minlength=len(rows)))], ["kept", "n_bytes", "n_removed", "n_spans"])
        yield pa.RecordBatch.from_arrays(
            [rows.column("row"), pa.array([p.decode("utf-8", "ignore") for p in parts], pa.string()), repeats], ["row", "text", "repeats"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents with their repeated passages taken out, one row for each row.

    documents: doc_id (long), text and any others, which stay. text becomes what is left of it,
    without cut characters. Adds (or replaces) the struct repeats: kept (all bytes left), n_bytes,
    n_removed and n_spans (runs of removed bytes). A null text counts as empty and becomes so.
    Rows with the same doc_id are at the same position, so neither repeats the other; a row with
    a null doc_id takes no part and stays whole.
    """
    spark = documents.sparkSession
    with Scratch(spark, "repeats") as scratch:
        spans = repeated_spans(documents.where("doc_id is not null"), scratch)
        found = scratch.keep(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), lasting=True)
        wanted = spark.sparkContext.broadcast(build_filter(found.select("doc_id")))

    others = [c for c in documents.columns if c not in ("text", "repeats")]
    packed = documents.select("doc_id", F.struct(*others).alias("row"), "text")
    row = packed.schema["row"].dataType.simpleString()
    result = f"row {row}, text string, repeats struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>"

    def has_spans(batch: pa.RecordBatch) -> np.ndarray:
        ids = batch.column("doc_id")
        return may_contain(wanted.value, pc.fill_null(ids, 0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(~has_spans(batch)))
            none = pa.nulls(len(rows), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield from _cut(pa.RecordBatch.from_arrays([rows.column("row"), rows.column("text"), none], ["row", "text", "spans"]))

    def others_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(has_spans(batch)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _cut(batch)

    # Only texts that may have something to remove are shuffled to meet their spans.
    repeating = (packed.mapInArrow(others_of, packed.schema).join(found, "doc_id", "left")
                 .select("row", "text", "spans").mapInArrow(cut, result))
    return packed.mapInArrow(whole, result).union(repeating).select("row.*", "text", "repeats")


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))

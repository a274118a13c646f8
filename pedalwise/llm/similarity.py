"""Find documents that say nearly the same: a Jaccard join on five-word shingles.

Two documents link when their shingle sets have a similarity of at least 75 %. The join is a
prefix-filtered set join with adaptive multi-match prefixes. With the shingles of a document
in a fixed global order, rare ones first, any partner shares one of its first
``n - ceil(0.75 n) + 1`` shingles, and ``k`` of its first ``n - ceil(0.75 n) + k``. Where a
prefix holds frequent shingles, so that one shared shingle would bring many candidates, the
document takes a longer prefix and demands that many more shared shingles before texts are
compared; the length comes from the estimated cost of its candidates. A large set demands at
least a sixteenth of its size, so documents that merely quote the same passages drop out early.

A group of copies of any size takes work in proportion to its members. Of documents with the
same set only the first takes part in the join. There, every document first
meets only one of the documents that have the same shingle. Links found there join documents
into components, and shingles whose documents already are in one component are done. Only
what is left, documents that share a prefix but are not connected yet, meets pair by pair.
The components are exactly those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.llm.bloom import build_filter, may_contain
from pedalwise.llm.components import connected_components
from pedalwise.llm.scratch import Scratch
from pedalwise.llm.text_bytes import mix, rolling_sums, runs, span_hashes, text_groups, text_of

SHINGLE_WORDS = 5
#: Documents link at this similarity, in percent.
PERCENT = 75
#: Shingles are counted in so many cells, in blocks of COUNT_BLOCK; the order only affects speed.
COUNT_CELLS, COUNT_BLOCK = 1 << 23, 1 << 13
#: Bits that sum up a set, to tell many sets apart without their shingles.
SIGNATURE_BITS = 1024
#: Every set demands so many shared shingles, or this part of its size if that is more; and up to
#: MORE_MATCHES on top where they save candidates.
LEAST_MATCHES, MATCHES_PART, MORE_MATCHES = 4, 16, 8
#: Comparing two texts costs about as much as so many rows of the candidate join.
COMPARISON_COST = 50
MEETINGS = 2
PAIRS_AT_ONCE = 128

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A"):ord("Z") + 1] += 32


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, and where each text's begin.

    A text of fewer than five words has its whole word sequence as its only shingle.
    """
    starts, ends = runs(~SPACE[data], bounds)
    words = span_hashes(rolling_sums(LOWERED[data]), starts, ends)
    n_words = np.bincount(text_of(starts, bounds), minlength=len(bounds) - 1)
    first = np.cumsum(n_words) - n_words
    weights = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64))

    per_text = np.maximum(n_words - SHINGLE_WORDS + 1, 0)
    text = np.repeat(np.arange(len(n_words)), per_text)
    at = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + first[text]
    shingles = [mix(sum(words[at + k] * weights[k] for k in range(SHINGLE_WORDS)))] if len(at) else []
    texts = [text]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n_words == n)
        if len(short):
            shingles.append(mix(sum(words[first[short] + k] * weights[k] for k in range(n)) + np.uint64(n)))
            texts.append(short)
    if not shingles:
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    shingle, text = np.concatenate(shingles).view(np.int64), np.concatenate(texts[-len(shingles):])
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])))
    return shingle[new], np.searchsorted(text[new], np.arange(len(bounds)))


def cells_of(shingle: np.ndarray) -> np.ndarray:
    """The counting cell of each shingle; shingles that share one are told apart by nothing else."""
    return (shingle.view(np.uint64) >> np.uint64(64 - COUNT_CELLS.bit_length() + 1)).astype(np.int64)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, with its set's size, hash and signature; then, by block of cells, how
    many documents of the task have a shingle of each cell, up to 255.

    A bit of the signature tells whether an odd number of the set's shingles belong to it.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_hash", pa.int64()), ("signature", pa.list_(pa.int64())),
                        ("block", pa.int64()), ("counts", pa.binary())])

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        length = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(length, f.type)) for f in schema], schema=schema)

    counts = np.zeros(COUNT_CELLS, np.uint32)
    for batch, data, bounds in text_groups(batches):
        shingle, per_text = shingle_sets(data, bounds)
        cell, count = np.unique(cells_of(shingle), return_counts=True)
        counts[cell] += count.astype(np.uint32)
        size = np.diff(per_text)
        bit = np.repeat(np.arange(len(size)), size) * SIGNATURE_BITS + (shingle & (SIGNATURE_BITS - 1))
        signature = np.packbits(np.bincount(bit, minlength=len(size) * SIGNATURE_BITS) & 1).view(np.int64)
        words = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * (SIGNATURE_BITS // 64)), pa.array(signature))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingle.view(np.uint64)))))
        set_hash = (sums[per_text[1:]] - sums[per_text[:-1]]).view(np.int64)
        yield rows(doc_id=batch.column("doc_id").cast(pa.int64()), n_shingles=pa.array(size), set_hash=pa.array(set_hash), signature=words)
    blocks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, COUNT_BLOCK)
    used = np.flatnonzero(blocks.any(1))
    for first in range(0, len(used), 256):
        part = used[first:first + 256]
        yield rows(block=pa.array(part), counts=pa.array([blocks[i].tobytes() for i in part], pa.binary()))


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counts for each block; a task holds one array for each of its blocks."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.uint32)
    for block, counts in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([counts.tobytes()], pa.binary())], ["block", "counts"])


def count_shingles(blocks: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each cell are, about, above what an average cell has.

    Every shingle of every document is counted, in a sketch of fixed size that tasks add up.
    """
    counts = np.zeros((COUNT_CELLS // COUNT_BLOCK, COUNT_BLOCK), np.uint32)
    for row in blocks.repartition("block").mapInArrow(_add_blocks, "block long, counts binary").collect():
        counts[row.block] = np.frombuffer(row.counts, np.uint32)
    return np.maximum(counts.ravel(), int(counts.mean())) - np.uint32(int(counts.mean()))


def choose_prefixes(shingle: np.ndarray, bounds: np.ndarray,
                    counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which shingles each set is looked up by: their places, their sets, their ranks in the
    global order, and how many of them each set must share with a partner."""
    size = np.diff(bounds)
    partners = counts[cells_of(shingle)].astype(np.int64)
    text = np.repeat(np.arange(len(size)), size)
    order = np.lexsort((shingle, partners, text))
    below = np.concatenate(([0], np.cumsum(partners[order])))

    overlap = -(-PERCENT * size // 100)
    # What lies behind the prefix grows with the size, so a smaller partner's prefix leaves out no more.
    behind = np.maximum(np.minimum(overlap - LEAST_MATCHES, PERCENT * size // 100 - size // MATCHES_PART), 0)
    cost = np.full((MORE_MATCHES, len(size)), np.inf)
    for more in range(MORE_MATCHES):
        length, matches = size - behind + more, np.maximum(overlap - behind + more, 1)
        candidates = below[np.minimum(bounds[:-1] + length, bounds[1:])] - below[bounds[:-1]]
        # Whoever shares so many shingles is met as many times.
        cost[more] = np.where((more == 0) | (more <= behind), length + candidates * (1 + COMPARISON_COST / matches), np.inf)
    more = cost.argmin(0)
    matches, length = overlap - behind + more, size - behind + more
    rank = np.arange(len(shingle)) - bounds[:-1][text]
    inside = rank < length[text]
    return order[inside], text[inside], rank[inside], matches


def _named(batches: Iterator[pa.RecordBatch], wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    """The rows whose doc_id is in the filter, and a few others."""
    for batch in batches:
        yield batch.filter(pa.array(may_contain(wanted.value, batch.column("doc_id").to_numpy())))


def prefix_rows(documents: DataFrame, originals: DataFrame, counts: np.ndarray) -> DataFrame:
    """One row per document and shingle of its prefix: shingle, doc_id, n (set size), rest (how
    many shingles of the set come later in the global order) and matches.

    originals: the doc_ids that are needed; a few others may have rows as well.
    """
    context = documents.sparkSession.sparkContext
    wanted, counts = context.broadcast(build_filter(originals)), context.broadcast(counts)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_groups(_named(batches, wanted)):
            shingle, per_text = shingle_sets(data, bounds)
            place, text, rank, matches = choose_prefixes(shingle, per_text, counts.value)
            size = np.diff(per_text)[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle[place]), batch.column("doc_id").take(pa.array(text)),
                 pa.array(size.astype(np.int32)), pa.array((size - rank - 1).astype(np.int32)), pa.array(matches[text].astype(np.int32))],
                ["shingle", "doc_id", "n", "rest", "matches"])

    return documents.select("doc_id", "text").mapInArrow(rows, "shingle long, doc_id long, n int, rest int, matches int")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose texts, side by side in each row, are similar enough."""
    for batch in batches:
        for first in range(0, len(batch), PAIRS_AT_ONCE):
            rows = batch.slice(first, PAIRS_AT_ONCE)
            sides = pa.concat_arrays([rows.column("text_a"), rows.column("text_b")])
            shingles, texts, seen = [], [], 0
            for part, data, bounds in text_groups(iter([pa.RecordBatch.from_arrays([sides], ["text"])])):
                shingle, per_text = shingle_sets(data, bounds)
                shingles.append(shingle)
                texts.append(np.repeat(np.arange(len(part)) + seen, np.diff(per_text)))
                seen += len(part)
            shingle, text = np.concatenate(shingles), np.concatenate(texts)
            both = np.bincount(text, minlength=2 * len(rows)).reshape(2, -1).sum(0)
            pair = text % len(rows)
            order = np.lexsort((shingle, pair))
            shingle, pair = shingle[order], pair[order]
            same = (shingle[1:] == shingle[:-1]) & (pair[1:] == pair[:-1])
            common = np.bincount(pair[1:][same], minlength=len(rows))
            similar = (common > 0) & (100 * common >= PERCENT * (both - common))
            yield rows.select(["a", "b"]).filter(pa.array(similar))


def similar_pairs(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the candidate pairs (a, b) whose whole texts are similar enough."""
    wanted = documents.sparkSession.sparkContext.broadcast(
        build_filter(candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    texts = documents.select("doc_id", "text").mapInArrow(lambda batches: _named(batches, wanted), "doc_id long, text string")
    return (candidates.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .mapInArrow(_similar, "a long, b long"))


def _shared_prefixes(rows: DataFrame) -> DataFrame:
    """The prefix rows of shingles that several documents have, for documents with enough of them
    to be similar to any other.

    Adds how many of these a document has (shared), and how many up to each one (upto).
    """
    size = F.col("n")
    least = F.least(F.ceil(PERCENT * size / 100), F.greatest(F.lit(LEAST_MATCHES), F.floor(size / MATCHES_PART)))
    in_order = Window.partitionBy("doc_id").orderBy(F.desc("rest"))
    return (rows.withColumn("documents", F.count("*").over(Window.partitionBy("shingle"))).where("documents > 1").drop("documents")
            .withColumns({"upto": F.row_number().over(in_order), "shared": F.count("*").over(Window.partitionBy("doc_id"))})
            .where(F.col("shared") >= least))


def _unconnected(prefixes: DataFrame, components: DataFrame | None) -> DataFrame:
    """The prefix rows of shingles whose documents lie in several components.

    Adds each document's component and the shingle's largest one; every pair that is still
    open has a document outside the largest. Rows are shuffled by shingle before they are
    grouped, so that neither the groups nor the join shuffle them again.
    """
    rows = (prefixes.withColumn("component", F.col("doc_id")) if components is None else
            prefixes.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))).repartition("shingle")
    sizes = rows.groupBy("shingle", "component").agg(
        F.count("*").alias("count"), F.max("shared").alias("shared"), F.min(F.struct(F.xxhash64("shingle", "doc_id"), "doc_id", "n", "rest", "upto", "matches")).alias("member"))
    mixed = (sizes.groupBy("shingle").agg(F.max(F.struct("count", "shared", "component", "member")).alias("most"), F.count("*").alias("parts"))
             .where("parts > 1").select("shingle", F.col("most.component").alias("largest"), F.col("most.member").alias("member")))
    return rows.join(mixed, "shingle")


def _can_reach(a: str, b: str) -> Column:
    """Whether two documents that share a prefix shingle can still be similar enough.

    They have in common at most the shared shingles up to this one and all that follow.
    """
    most = F.least(f"{a}.upto", f"{b}.upto") + F.least(f"{a}.rest", f"{b}.rest")
    return 100 * most >= PERCENT * (F.col(f"{a}.n") + F.col(f"{b}.n") - most)


def _differ_little(a: str, b: str) -> Column:
    """Whether the signatures leave room for enough in common.

    Each differing bit stands for a shingle at least that only one of the sets has, and similar
    sets have at most a seventh of their sizes' sum of those.
    """
    differing = sum((F.bit_count(F.col(f"{a}.signature")[i].bitwiseXOR(F.col(f"{b}.signature")[i])) for i in range(SIGNATURE_BITS // 64)), F.lit(0))
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _open_pairs(rows: DataFrame, summaries: DataFrame) -> DataFrame:
    """All pairs (a, b) in different components that share enough of their prefixes.

    Prefixes hold all shingles in common up to the last shared one, so two documents have in
    common at most those and what follows it. Different texts under one id are told apart by
    their set sizes.
    """
    signatures = summaries.select("doc_id", F.col("n_shingles").cast("int").alias("n"), "signature").dropDuplicates(["doc_id", "n"])
    rows = rows.join(signatures, ["doc_id", "n"])
    one, other = rows.where("component <> largest").alias("one"), rows.alias("other")
    return (one.join(other, (F.col("one.shingle") == F.col("other.shingle"))
                     & (F.col("one.component") != F.col("other.component"))
                     & ((F.col("other.component") == F.col("other.largest")) | (F.col("one.doc_id") < F.col("other.doc_id")))
                     & _can_reach("one", "other") & _differ_little("one", "other"))
            .groupBy(F.least("one.doc_id", "other.doc_id").alias("a"), F.greatest("one.doc_id", "other.doc_id").alias("b"),
                     F.least("one.n", "other.n").alias("smaller"), F.greatest("one.n", "other.n").alias("larger"))
            .agg(F.count("*").alias("shared"), F.min(F.least("one.matches", "other.matches")).alias("matches"),
                 F.min(F.least("one.rest", "other.rest")).alias("rest"))
            .where("shared >= matches")
            .where(100 * (F.col("shared") + F.col("rest")) >= PERCENT * (F.col("smaller") + F.col("larger") - F.col("shared") - F.col("rest")))
            .select("a", "b").distinct())


def similar_groups(documents: DataFrame) -> DataFrame:
    """One row per document row: doc_id, n_shingles and component_id, the smallest doc_id that
    can be reached by links, the document itself included.

    documents: doc_id (long), text; other columns are ignored. Texts that are null or have no
    word have no shingles and link with nothing. Rows that repeat a doc_id count as one
    document that says all of it, but where their texts differ and have equally many shingles,
    a link of one of them may be missed. A null doc_id has no component.
    """
    spark = documents.sparkSession
    known = documents.where("doc_id is not null")
    with Scratch(spark, "similar-groups") as scratch:
        seen = scratch.keep(documents.select("doc_id", "text").mapInArrow(
            _summarise, "doc_id long, n_shingles long, set_hash long, signature array<long>, block long, counts binary"))
        counts = count_shingles(seen.where("block is not null").select("block", "counts"))
        summaries = seen.where("block is null").select("doc_id", "n_shingles", "set_hash", "signature")
        same_set = summaries.where("doc_id is not null and n_shingles > 0").groupBy("n_shingles", "set_hash")
        firsts = scratch.keep(same_set.agg(F.min("doc_id").alias("a")))
        links = scratch.keep(summaries.join(firsts, ["n_shingles", "set_hash"]).where("doc_id <> a").select("a", F.col("doc_id").alias("b")))
        prefixes = scratch.keep(_shared_prefixes(prefix_rows(known, firsts.select("a").distinct(), counts)))
        scratch.release()

        # Each document meets one member of the largest component for each of its shingles: at
        # first the document that shares most of its prefix, as the original of many copies does,
        # and later another one for each shingle. This connects nearly all that belong together at
        # a cost in proportion to the rows.
        components = None
        for _ in range(MEETINGS):
            rows = _unconnected(prefixes, components)
            met = (rows.where("component <> largest").alias("row").where(_can_reach("row", "row.member"))
                   .select(F.col("member.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
            met = scratch.keep(met)
            scratch.release()
            links = links.union(scratch.keep(similar_pairs(met, known)))
            components = connected_components(links, scratch)
            scratch.release()

        rows = scratch.keep(_unconnected(prefixes, components).drop("member"))
        links = links.union(scratch.keep(similar_pairs(scratch.keep(_open_pairs(rows, summaries)), known)))
        components = connected_components(links, scratch)
        return (summaries.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).checkpoint())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that every document belongs to."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))

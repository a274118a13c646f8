"""Find near-copies among embedding vectors with the same label.

Each vector gets a binary code: the signs of its coordinates after a random rotation, and
with it a factor, the inner product of the unit vector and its code. The angle between a
vector and a code, less the angle between the code and its own vector, is a lower bound of
the angle between both vectors. Only pairs whose bound reaches the threshold are computed.

Large labels are divided into cells around some of their vectors, the pivots. A vector is at
home in the cell of its nearest pivot and a guest in each other cell whose border is so close
that a link may cross it, so no link is missed. Cells that are too large, as for a vector that
is copied very often, are split into blocks that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.components import connected_components
from pedalwise.llm.scratch import Scratch

COSINE = 0.93
#: So many vectors of a label share a cell on average, until it has its greatest number of pivots.
CELL_VECTORS = 1024
LABEL_PIVOTS = 256
BLOCK_VECTORS = 1024
#: Keeps rounding from hiding a pair exactly at the threshold or a vector exactly at a border.
SLACK = 1e-9
PAIRS_AT_ONCE = 50_000
SEED = 7


@lru_cache(maxsize=4)
def rotation(dimensions: int, nr: int) -> np.ndarray:
    """A random rotation, always the same for the same number."""
    square, triangle = np.linalg.qr(np.random.default_rng([SEED, dimensions, nr]).normal(size=(dimensions, dimensions)))
    return square * np.sign(np.diag(triangle))


def code_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label, vector (unit length), code (one sign per bit) and factor.

    Leaves out vectors that can't link: null, empty or zero ones, and those with null or
    non-finite components.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.array(v, float) if v else np.zeros(1) for v in batch.column("embedding").to_pylist()]
            norm = np.array([np.sqrt((v / m) @ (v / m)) * m if 0 < (m := np.abs(v).max()) < np.inf else np.nan for v in lists])
            size = np.where(np.isfinite(norm) & (norm > 0), [len(v) for v in lists], 0)
            for n in set(size) - {0}:
                own = np.flatnonzero(size == n)
                unit = np.stack([lists[i] for i in own]) / norm[own, None]
                turned = unit @ rotation(n, 0)
                factor = np.abs(turned).sum(1) / np.sqrt(n)
                kept = batch.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [kept.column("vec_id"), kept.column("label"), pa.array(list(unit)),
                     pa.array([b.tobytes() for b in np.packbits(turned > 0, axis=1)]), pa.array(factor)],
                    ["vec_id", "label", "vector", "code", "factor"])

    return (vectors.where("label is not null and vec_id is not null and embedding is not null").select("vec_id", "label", "embedding")
            .mapInArrow(rows, "vec_id long, label int, vector array<double>, code binary, factor double"))


def choose_pivots(coded: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Some vectors of each large label, by label and length."""
    large = coded.groupBy("label", F.size("vector").alias("length")).count().where(F.col("count") > CELL_VECTORS)
    share = F.least(F.lit(1 / CELL_VECTORS), F.lit(LABEL_PIVOTS) / F.col("count"))
    chosen = (coded.withColumn("length", F.size("vector")).join(large, ["label", "length"])
              .where(F.pmod(F.xxhash64("vec_id", F.lit(SEED)), F.lit(1 << 40)) < share * (1 << 40)).select("label", "length", "vector"))
    pivots = {}
    for label, length, vector in chosen.collect():
        pivots.setdefault((label, length), []).append(vector)
    return {key: np.unique(np.array(some), axis=0) for key, some in pivots.items()}


def find_cells(unit: np.ndarray, pivots: np.ndarray) -> list[np.ndarray]:
    """For each vector the cell where it is at home, then those where it is a guest.

    Two vectors of different cells meet once, in the cell with the lower number.
    """
    near = unit @ pivots.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    # The sine of a vector's angle to the border is the difference of its nearness to both pivots by their distance.
    reach = np.sqrt(1 - COSINE ** 2) * apart[home] + SLACK
    guest = (near[np.arange(len(unit)), home][:, None] - near <= reach) & (np.arange(len(pivots)) < home[:, None])
    return [np.append(h, np.flatnonzero(g)) for h, g in zip(home, guest)]


def place_vectors(coded: DataFrame) -> DataFrame:
    """The coded vectors, one row for each of their cells, with length, cell and guest."""
    shared = coded.sparkSession.sparkContext.broadcast(choose_pivots(coded))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, vector = batch.column("label").to_numpy(), batch.column("vector").to_numpy(zero_copy_only=False)
            length = np.array([len(v) for v in vector], int)
            cells = [np.zeros(1, int)] * len(batch)
            for key in set(zip(label.tolist(), length.tolist())) & set(shared.value):
                own = np.flatnonzero((label == key[0]) & (length == key[1]))
                for i, found in zip(own, find_cells(np.stack(vector[own]), shared.value[key])):
                    cells[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length), pa.array(cells, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "length", "cells"])

    placed = coded.mapInArrow(rows, "vec_id long, label int, vector array<double>, code binary, factor double, length long, cells array<long>")
    return placed.select("*", F.posexplode("cells").alias("nr", "cell")).withColumn("guest", F.col("nr") > 0).drop("cells", "nr")


def link_block(rows: pa.Table) -> pa.Table:
    """Links among the vectors of one block, or between two blocks: for every vector with any,
    their number and the smallest id that it is connected to."""
    ids, block = rows.column("vec_id").to_numpy(), rows.column("block").to_numpy()
    unit, factor = np.stack(rows.column("vector").to_numpy()), rows.column("factor").to_numpy()
    first, second, n = rows.column("first")[0].as_py(), rows.column("second")[0].as_py(), unit.shape[1]
    bits = np.unpackbits(np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(ids), -1), axis=1, count=n)
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    # A vector within the threshold's angle of another is within that and the other's own angle of its code.
    least = np.cos(np.minimum(np.arccos(np.minimum(factor[right], 1)) + np.arccos(COSINE), np.pi)) - SLACK
    likely = (unit[left] @ rotation(n, 0)) @ (2.0 * bits[right].T - 1) / np.sqrt(n) >= least
    a, b = np.nonzero(np.triu(likely, 1) if first == second else likely)
    a, b = left[a], right[b]
    links = [np.zeros((2, 0), int)]
    for k in range(0, len(a), PAIRS_AT_ONCE):
        x, y = a[k:k + PAIRS_AT_ONCE], b[k:k + PAIRS_AT_ONCE]
        near = ((unit[x] * unit[y]).sum(1) >= COSINE) & (ids[x] != ids[y])
        links.append(np.stack([x[near], y[near]]))
    a, b = np.concatenate(links, 1)
    many, lowest = np.bincount(np.concatenate([a, b]), minlength=len(ids)), ids.copy()
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, before[a])
        if (lowest == before).all():
            break
    own = many > 0
    return pa.table({"vec_id": ids[own], "n_links": many[own], "lowest": lowest[own]})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector row: vec_id, n_links (other vectors linked to it), component_id (the smallest
    vec_id that links lead to, itself included) and kept (it is that smallest one).

    vectors: vec_id (unique), embedding, label; other columns are ignored. Vectors of unlike
    labels or lengths never link, nor do those with a null label or nothing to compare.
    """
    with Scratch(vectors.sparkSession, "link-vectors") as scratch:
        placed = scratch.keep(place_vectors(scratch.keep(code_vectors(vectors))))
        cell = ["label", "length", "cell"]
        sizes = placed.groupBy(*cell).agg(F.ceil(F.count_if(~F.col("guest")) / BLOCK_VECTORS).alias("homes"),
                                          F.ceil(F.count_if("guest") / BLOCK_VECTORS).alias("guests"))
        # Blocks at home meet each other and all blocks of guests; guests do not meet among themselves.
        split = (placed.join(sizes.where("homes > 1 or guests > 0"), cell, "left")
                 .withColumns({"homes": F.coalesce("homes", F.lit(1)), "guests": F.coalesce("guests", F.lit(0))})
                 .where("homes > 0")
                 .withColumn("block", F.when(F.col("guest"), F.col("homes") + F.pmod(F.xxhash64("vec_id"), F.greatest("guests", F.lit(1))))
                             .otherwise(F.pmod(F.xxhash64("vec_id"), F.greatest("homes", F.lit(1)))))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("homes") - 1 + F.when(F.col("guest"), 0).otherwise(F.col("guests"))))))
        meeting = [*cell, F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")]
        split = split.select("vec_id", "vector", "code", "factor", "block", *meeting)
        linked = scratch.keep(split.groupBy(*cell, "first", "second").applyInArrow(link_block, "vec_id long, n_links long, lowest long"))
        components = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("lowest").alias("b")), scratch)
        counts = linked.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        component = F.coalesce("component", "vec_id")
        return (vectors.select("vec_id").join(counts, "vec_id", "left")
                .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        (F.col("vec_id") == component).alias("kept")).checkpoint())


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that every embedding belongs to, and which one of it to keep."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

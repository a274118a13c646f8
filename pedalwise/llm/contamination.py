"""Find benchmark passages inside training documents.

An item is cut into windows of 13 consecutive words (a shorter item is one window), and a
document is hit wherever a whole window occurs in it. This is a set join at containment 1:
with the words of a window ordered by how rare they are in the documents, the necessary
prefix is the single rarest word. Documents and windows therefore meet on that word alone;
the word's place in the window gives the place where the window would have to start, length
and position bounds drop what can't fit, and the words there are compared exactly.

Everything runs in DataFrame functions. The windows reach the documents by broadcast, in
blocks of at most ``WINDOWS_PER_BLOCK`` windows; a larger benchmark takes more blocks and as
many more scans of the documents, so no broadcast grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.session import checkpoint_dir

WINDOW_WORDS = 13
#: A broadcast window takes about 200 bytes, a full block about 20 MB.
WINDOWS_PER_BLOCK = 100_000
#: A document counts as contaminated when at least one word in so many is hit.
WORDS_PER_HIT = 20

#: Words are runs of digits, letters a-z and all characters outside ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII texts take the faster built-in way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(items: DataFrame) -> DataFrame:
    """One row per item and window: item_id, window (its words), n (their number)."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start") + 1, F.lit(WINDOW_WORDS)).alias("window"))
            .withColumn("n", F.size("window")).distinct())


def _with_rarest_word(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Add each window's rarest word over all documents and that word's offset in the window."""
    wanted = windows.select(F.explode("window").alias("word")).distinct()
    seen = (words.select(F.explode("words").alias("word")).join(F.broadcast(wanted), "word", "left_semi")
            .groupBy("word").count())
    ranked = (windows.select("item_id", "window", F.posexplode("window").alias("offset", "word"))
              .join(seen, "word", "left")
              .groupBy("item_id", "window")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("rarest")))
    return ranked.select("item_id", "window", F.size("window").alias("n"), F.col("rarest.word").alias("word"),
                         F.col("rarest.offset").alias("offset"))


def find_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences of item windows: doc_id, text_key, item_id, start and end (word positions).

    documents: doc_id, text. items: item_id, text. Other columns are ignored. Null or empty
    texts on either side have no occurrence. Repeated document rows give repeated occurrences.
    """
    checkpoint_dir(documents.sparkSession)
    words = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    windows = item_windows(items).withColumn("nr", F.monotonically_increasing_id()).checkpoint()
    blocks = -(-windows.count() // WINDOWS_PER_BLOCK)
    found = None
    for block in range(max(blocks, 1)):
        part = windows.where(F.pmod(F.xxhash64("nr"), F.lit(max(blocks, 1))) == block) if blocks > 1 else windows
        rarest = _with_rarest_word(part, words).withColumnRenamed("word", "rare_word")
        start = F.col("position") - F.col("offset")
        hits = (words.select("doc_id", "text_key", "words", F.posexplode("words").alias("position", "word"))
                .join(F.broadcast(rarest),
                      (F.col("word") == F.col("rare_word")) & (start >= 0) & (start + F.col("n") <= F.size("words"))
                      & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n")) == F.col("window")))
                .select("doc_id", "text_key", "item_id", start.alias("start"), (start + F.col("n")).alias("end")))
        found = hits if found is None else found.unionByName(hits)
    return found


def judge_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_words, n_hit (words inside occurrences), item_ids, contaminated.

    A null or empty text has no words and is clean. A repeated row gets the same verdict again.
    """
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda acc, s: F.struct(
            (acc["hit"] + F.greatest(s["end"] - F.greatest(s["start"], acc["upto"]), F.lit(0))).alias("hit"),
            F.greatest(acc["upto"], s["end"]).alias("upto")),
        lambda acc: acc["hit"])
    hits = (find_passages(documents, items)
            .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item_id").alias("item_ids"))
            .select("hit_id", "hit_key", covered.alias("n_hit"), "item_ids"))
    counted = documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                               F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    none = F.array().cast(hits.schema["item_ids"].dataType)
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
            .select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
                    ((n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    judged = judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return judged.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(ids, 256).alias("items_sha256"), "contaminated")

"""Format conversations as training windows of a limited number of tokens.

Prefix sums of the turns' tokens lay a grid over each conversation, and whole turns are
dealt to its cells, so that a window never cuts a turn. Every window starts with the system
turn, if the conversation opens with one, then repeats the last turns before it as history,
then brings its own turns. Only assistant texts among a window's own turns count for the
loss, so each is a target exactly once however often it is repeated.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a backslash is
doubled and ``<|`` becomes ``<\\|``, so no text can open or close a turn, and both steps can
be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What the markers of a turn count: each has four signs and a word.
MARKER_TOKENS = 15
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
#: Scripts that put no spaces between words.
UNSPACED = "".join(rf"\p{{Is{name}}}" for name in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def count_tokens(text: Column) -> Column:
    """An estimate of subword counts, on the high side for prose: one for each letter of scripts
    without spaces, for up to four letters or digits of other words, and for each other sign."""
    return F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[\p{{L}}\p{{N}}&&[^{UNSPACED}]]{{1,4}}|[^\s\p{{L}}\p{{N}}]"))


def format_windows(turns: DataFrame, window_tokens: int = WINDOW_TOKENS,
                   history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Per window: conv_id, window_no, formatted, n_repeated (turns at its head that are not
    its own) and targets (start and length, in characters, of the texts that count for the loss).

    turns: conv_id, turn, role, text; other columns are ignored. Null roles and texts are
    empty. Turns come in order of ``turn``, nulls first; equal numbers are ordered by role and
    text, and repeated rows stay repeated turns. A window holds at most ``window_tokens``,
    unless the system turn or a single turn is longer than that by itself.
    """
    by_conv = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    before = by_conv.rowsBetween(Window.unboundedPreceding, -1)

    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("tokens", MARKER_TOKENS + count_tokens(escape(F.concat_ws("\n", "role", "text"))))
            .withColumn("nr", F.row_number().over(by_conv)))
    rows = rows.withColumn("is_system", (F.col("nr") == 1) & (F.col("role") == "system"))
    rows = (rows.withColumn("system_tokens", F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(by_conv))
            .withColumn("size", F.when(F.col("is_system"), 0).otherwise(F.col("tokens")))
            .withColumn("begin", F.coalesce(F.sum("size").over(before), F.lit(0))))
    # A turn that begins in a cell reaches beyond it by less than its own length, so a cell and the
    # longest of the conversation's shorter turns fill a window; longer turns get one of their own.
    room = F.greatest(F.lit(window_tokens - history_tokens) - F.col("system_tokens"), F.lit(1))
    rows = rows.withColumn("long", 2 * F.col("size") > room)
    cell = F.greatest(room - F.max(F.when(~F.col("long"), F.col("size")).otherwise(0)).over(whole), F.lit(1))
    rows = rows.withColumn("span", F.struct(F.floor(F.col("begin") / cell).alias("cell"), "long"))
    opens = (F.col("begin") > 0) & (F.col("long") | (F.col("span") != F.lag("span").over(by_conv)))
    rows = (rows.withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int"))
            .withColumn("window_no", F.sum("opens").over(by_conv))
            .withColumn("last_window", F.sum("opens").over(whole)))
    by_window, end = Window.partitionBy("conv_id").orderBy("window_no"), F.max(F.col("begin") + F.col("size"))
    rows = (rows.withColumn("window_end", end.over(by_window.rangeBetween(0, 0)))
            .withColumn("next_end", end.over(by_window.rangeBetween(1, 1))))

    again = F.when(F.col("is_system"), F.sequence("window_no", "last_window")).when(
        (F.col("window_end") - F.col("begin") <= history_tokens)
        & (F.col("system_tokens") + F.col("next_end") - F.col("begin") <= window_tokens),
        F.array("window_no", F.col("window_no") + 1)).otherwise(F.array("window_no"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    pieces = (rows.select("conv_id", "nr", "role", F.col("window_no").alias("own_window"), F.explode(again).alias("window_no"),
                          head.alias("head"), escape(F.col("text")).alias("body"))
              .withColumn("piece", F.concat("head", "body", F.lit(END)))
              .withColumn("own", F.col("own_window") == F.col("window_no")))
    in_window = Window.partitionBy("conv_id", "window_no").orderBy("nr").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("piece")).over(in_window), F.lit(0)) + F.length("head")
    target = F.when(F.col("own") & (F.col("role") == "assistant"), F.struct(at.alias("start"), F.length("body").alias("length")))
    return (pieces.withColumn("target", target)
            .groupBy("conv_id", "window_no")
            .agg(F.array_sort(F.collect_list(F.struct("nr", "piece"))).alias("pieces"),
                 F.count_if(~F.col("own")).alias("n_repeated"),
                 F.array_sort(F.collect_list("target")).alias("targets"))
            .select("conv_id", "window_no", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "n_repeated", "targets"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from their windows: conv_id, turns (role and text, each once,
    in order), targets (the texts that count for the loss, in order) and formatted_chars."""
    pieces = F.slice(F.split("formatted", r"<\|end\|>"), F.col("n_repeated").cast("int") + 1, F.length("formatted") + 1)
    turns = F.transform(
        F.filter(pieces, lambda piece: piece != ""),
        lambda piece: F.struct(
            unescape(F.substring_index(F.substr(piece, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
            unescape(F.substr(piece, F.instr(piece, TEXT) + len(TEXT))).alias("text")))
    targets = F.transform("targets", lambda t: unescape(F.substr(F.col("formatted"), t["start"] + 1, t["length"])))
    return (windows.select("conv_id", "window_no", turns.alias("turns"), targets.alias("targets"), F.length("formatted").alias("chars"))
            .groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("window_no", "turns", "targets"))).alias("windows"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.flatten("windows.turns").alias("turns"), F.flatten("windows.targets").alias("targets"),
                    "formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum up what came through, one row each.

    turns_sha256 covers role, newline, text, newline of every turn; loss_chars and loss_sha256
    cover all texts under the loss mask, one after the other.
    """
    line = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("targets", "")
    return read_windows(format_windows(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(line, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")

"""Repair the turn structure of conversations at the least cost.

A trainable conversation is an optional system turn and then pairs of a user and an assistant
turn. Damaged ones have blank, repeated or broken-off turns, or turns out of order. Every turn
may be kept, given to another speaker or deleted, and empty turns may be inserted; the cheapest
edits win.

Each way to edit a conversation has a single integer as its weight. Its high digits are the
cost. Its low digits spell the edits, one octal digit for each letter in alphabetical order,
the first edit in the highest place and zeros after the last one. The smaller of two weights is
thus the cheaper one and, at equal cost, the one whose letters come first in the alphabet. One
pass from the last turn to the first takes the minimum for each turn and each part of the
pattern that the turns before may have reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
#: The edits: delete, insert, keep, give to another speaker. Their digits are in the order of their letters.
DIGIT = {"D": 1, "I": 2, "K": 3, "R": 4}
INSERT_COST, SPEAKER_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
#: Where a turn of each speaker leads: "" is the start, and a conversation may end there or after an assistant.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = ("", "a")
PLAN = "cost long, audit string, edits array<struct<edit: string, row: int, speaker: string>>"


def cheapest_edits(speakers: str, faults: str) -> tuple[int, str, list[tuple[str, int | None, str | None]]]:
    """The cost, the letters and the steps of the cheapest repair.

    speakers: the first letter of each turn's role. faults: for each turn ``b`` (blank), ``d``
    (duplicate), ``t`` (truncated) or another sign. A step names the turn it is about, counted
    from 1 (none if inserted), and the speaker of an inserted or reassigned turn.
    """
    bits = 3 * (2 * len(speakers) + 3)
    letters = (1 << bits) - 1

    def ahead(edit: str, cost: int, rest: int) -> int:
        spelled = DIGIT[edit] << (bits - 3) | (rest & letters) >> 3
        return ((rest >> bits) + cost) << bits | spelled

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        for _ in NEXT:  # more inserts in one place than the pattern has parts can't pay off
            best = {at: min(best[at], *[ahead("I", INSERT_COST, best[to]) for who, to in NEXT[at].items() if who != "s"]) for at in NEXT}
        return best

    never = 4 * (len(speakers) + 1) << bits  # dearer than to delete all
    best = with_inserts({at: 0 if at in ENDS else never for at in NEXT})
    for speaker, fault in zip(reversed(speakers), reversed(faults)):
        extra = TRUNCATED_COST * (fault == "t")
        before = {}
        for at, following in NEXT.items():
            ways = [ahead("D", DELETE_COST, best[at])]
            if fault not in "bd":
                ways += [ahead("K", extra, best[following[speaker]])] if speaker in following else []
                ways += [ahead("R", SPEAKER_COST + extra, best[to]) for who, to in following.items() if who != "s"]
            before[at] = min(ways)
        best = with_inserts(before)

    cost, spelled = best[""] >> bits, best[""] & letters
    audit = "".join(" DIKR"[int(digit)] for digit in f"{spelled:0{bits // 3}o}".rstrip("0"))
    at, row, steps = "", 0, []
    for edit in audit:
        row += edit != "I"
        who = speakers[row - 1] if edit == "K" else "a" if at == "u" else "u"
        steps.append((edit, None if edit == "I" else row, {"u": "user", "a": "assistant"}[who] if edit in "IR" else None))
        at = at if edit == "D" else NEXT[at][who]
    return cost, audit, steps


def fault_of(text: Column, seen_before: Column) -> Column:
    """The first fault of a turn: b (blank), d (duplicate), t (truncated: ends without . ! or ?) or - (none)."""
    shown = F.rtrim(text, F.lit(BLANKS))
    return (F.when(shown == "", "b").when(seen_before, "d")
            .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours that the pattern does not allow), cost, audit (the edits' letters) and turns, the
    repaired conversation as an array of role and text.

    turns: conv_id, turn, role, text; other columns are ignored. Null roles and texts are empty.
    Turns come in order of ``turn``, nulls first, and at equal numbers by role and text; repeated
    rows are duplicates. ``conversations`` (conv_id) adds those without any turn: they need no
    edits and stay empty. Rows with a null conv_id count as one conversation. Each conversation
    comes to a single row, as it does in the result.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = (turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
            .withColumn("nr", F.row_number().over(order))
            .withColumn("times", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("nr"))))
    said = said.select("conv_id", F.struct("nr", "turn", "role", "text", fault_of(F.col("text"), F.col("times") > 1).alias("fault")).alias("row"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)

    rows = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows")).withColumns({
        "speakers": F.array_join(F.transform("rows", lambda r: F.rpad(F.left(r["role"], F.lit(1)), 1, "-")), ""),
        "faults": F.array_join("rows.fault", ""),
        "numbers": F.array_distinct(F.filter("rows.turn", lambda n: n.isNotNull()))})
    planned = rows.withColumn("plan", F.udf(cheapest_edits, PLAN, useArrow=True)("speakers", "faults"))
    before = F.transform(F.col("speakers_apart"), lambda s, i: F.concat(F.get("speakers_apart", i - 1), s))
    repaired = F.transform(
        F.filter("plan.edits", lambda e: e["edit"] != "D"),
        lambda e: F.struct(F.coalesce(e["speaker"], F.get("rows", e["row"] - 1)["role"]).alias("role"),
                           F.coalesce(F.get("rows", e["row"] - 1)["text"], F.lit("")).alias("text")))
    return planned.withColumn("speakers_apart", F.split("speakers", "")).select(
        "conv_id",
        F.coalesce(F.array_max("numbers") - F.array_min("numbers") + 1 - F.size("numbers"), F.lit(0)).cast("long").alias("gaps"),
        *[F.size(F.filter("rows.fault", lambda f: f == sign)).cast("long").alias(name)
          for sign, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
        F.size(F.filter(before, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "plan.cost", "plan.audit", repaired.alias("turns"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The repairs with repaired_sha256, over the lines ``role:text`` of each conversation, in place of its turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")

"""The prefix tree and the repair of conversations against brute force; all turns are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

import pytest

from pedalwise.llm.prefix_trie import prefix_trie, trie_digests
from pedalwise.llm.turn_repair import cheapest_edits, repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, node string, rows int"


def made_up_turns():
    rng = random.Random(5)
    rows = []
    for conv in range(120):
        start = rng.choice([["hi", "yes?"], ["hi", "yes?", "more"], ["one"], []])
        said = start + [rng.choice(["a", "bb", "ccc."]) for _ in range(rng.randrange(4))]
        rows += [(conv, i, "user" if i % 2 == 0 else "assistant", text, "x", 1) for i, text in enumerate(said)]
    rows += [(500, i, "user", f"turn {i % 7}", None, None) for i in range(400)]           # very long
    rows += [(501, None, None, None, None, None), (501, 3, "user", None, None, None)]      # nulls
    rows += [(502, 1, "user", "twice", None, None)] * 2 + [(502, 1, "user", "tied", None, None)]
    return rows + [(None, 1, "user", "no conversation", None, None)]


def conversations_of(rows):
    found = defaultdict(list)
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            found[conv].append((role or "", text or ""))
    return found


@pytest.mark.parametrize("range_turns, range_lists", [(20_000, 64), (40, 6)])
def test_prefix_trie_equals_brute_force(spark, range_turns, range_lists):
    rows = made_up_turns()
    said = conversations_of(rows) | {900: [], 901: []}
    members, children = defaultdict(set), defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
    want = {(min(convs), len(node)): (
        min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()}

    turnless = spark.createDataFrame([(900,), (901,), (3,)], "conv_id long")
    nodes = trie_digests(prefix_trie(spark.createDataFrame(rows, SCHEMA), turnless, range_turns, range_lists)).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in nodes}
    assert len(nodes) == len(want) and got == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    assert repair_conversations(none).count() == 0


def by_search(speakers, faults):
    """The cheapest edits, the first by letters, found by trying them all in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(speakers) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles, audit) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles, audit))
        ways = [(2, "I", at, who) for who in "ua"]
        if at < len(speakers):
            ways.append((3, "D", at + 1, ""))
            if faults[at] not in "bd":
                extra = int(faults[at] == "t")
                ways += [(extra, "K", at + 1, speakers[at])] + [(2 + extra, "R", at + 1, who) for who in "ua"]
        for more, letter, to, who in ways:
            heapq.heappush(heap, (cost + more, audit + letter, to, roles + who))


def test_cheapest_edits_equal_a_full_search():
    for n in range(4):
        for speakers in itertools.product("sua-", repeat=n):
            for faults in itertools.product("-bt", repeat=n):
                assert cheapest_edits("".join(speakers), "".join(faults))[:2] == by_search(speakers, faults)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hello there.", None, None), (1, 1, "assistant", "Yes?", None, None), (1, 1, "assistant", "Yes?", None, None),
        (1, 5, "user", "Go on", None, None),                                       # truncated, without an answer
        (2, None, None, None, None, None), (2, 2, "tool", "Fine.\n", None, None), (2, 3, "assistant", " \t", None, None),
        (4, 0, "system", "Be kind.", None, None), (4, 1, "user", "Ok!", None, None), (4, 2, "assistant", "Ok.", None, None),
    ]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(3,), (4,)], "conv_id long")).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (3, 0, 1, 1, 1, 6, "KKDD")
    assert [tuple(t) for t in one.turns] == [("user", "Hello there."), ("assistant", "Yes?")]
    two = got[2]
    assert (two.gaps, two.blank, two.truncated, two.illegal, two.cost, two.audit) == (0, 2, 0, 2, 9, "DDD")
    assert two.turns == [] and got[3].turns == [] and (got[3].cost, got[3].audit, got[3].gaps) == (0, "", 0)
    assert (got[4].cost, got[4].audit, len(got[4].turns)) == (0, "KKK", 3)


def test_long_conversation_and_digest(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"Turn {i}.", None, None) for i in range(3000)]
    row = repair_digests(repair_conversations(spark.createDataFrame(rows, SCHEMA))).first()
    assert row.audit == "K" * 3000 and row.cost == 0
    assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows).encode()).hexdigest()

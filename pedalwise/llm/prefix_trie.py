"""Find what conversations have in common from their first turn on, and what storing it once saves.

Every distinct beginning of a conversation is a node of one big prefix tree. Turns are first
numbered in a dictionary, so that a conversation is a short list of numbers, and equal
conversations are counted as one. The lists are then put in order and dealt out by range. Each
range becomes a ternary search tree: a node has the number of its turn, a lower and a higher
sibling and its first continuation, and inserting the middle list of the sorted range first keeps
siblings balanced. One pass over the nodes, the latest first, adds up members, leaves and savings.

Only nodes on the first and the last path of a range can go on in another range. These paths,
with all that hangs off them added up, are the lists of the next round, which merges them in the
same way, until a single range is left. A beginning that any number of conversations share thus
never comes to one task whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalwise.llm.scratch import Scratch

#: A range holds about so many turns, and so many conversations at least.
RANGE_TURNS, RANGE_LISTS = 20_000, 64
#: Members are gathered in blocks of 2 ** BLOCK_BITS consecutive ids.
BLOCK_BITS = 12

#: What a path carries for its node at ``depth``: the members, children, leaves and savings that do not go on along the path.
PART = pa.struct([("depth", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("n_children", pa.int64()),
                  ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.string())])
PATH = pa.struct([("turns", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("parts", pa.list_(PART))])
NODE = pa.struct([*PART, pa.field("parent_conv_id", pa.int64()), pa.field("node", pa.string()), pa.field("parent", pa.string())])

COUNTS = "depth: long, n_convs: long, conv_id: long, n_children: long, n_leaves: long, saved_tokens: long, ends: string"
PATH_SCHEMA = f"struct<turns: array<long>, lengths: array<long>, parts: array<struct<{COUNTS}>>>"
ROUND_SCHEMA = f"finished struct<{COUNTS}, parent_conv_id: long, node: string, parent: string>, onward {PATH_SCHEMA}"


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first and then the middles of both halves, and so on."""
    halves = [(0, n)]
    while halves:
        low, high = halves.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            halves += [(low, middle), (middle + 1, high)]


class SearchTree:
    """A ternary search tree over lists of turn numbers; node 0 is the empty beginning."""

    def __init__(self) -> None:
        self.turn, self.length, self.depth, self.parent = [0], [0], [0], [0]
        self.lower, self.higher, self.onward = [0], [0], [0]  # 0: none

    def _new(self, turn: int, length: int, parent: int) -> int:
        self.turn.append(turn)
        self.length.append(length)
        self.depth.append(self.depth[parent] + 1)
        self.parent.append(parent)
        for links in (self.lower, self.higher, self.onward):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, turns: list[int], lengths: list[int]) -> list[int]:
        """The nodes of all beginnings of the list, the empty one included."""
        path = [0]
        for turn, length in zip(turns, lengths):
            links, at = self.onward, path[-1]
            while links[at]:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.lower if turn < self.turn[at] else self.higher
            else:
                links[at] = at = self._new(turn, length, path[-1])
            path.append(at)
        return path


def _names(turns: list[int]) -> list[str]:
    """A name for each beginning of the list, equal wherever the beginning is the same."""
    so_far, names = hashlib.sha256(), []
    names.append(so_far.hexdigest()[:32])
    for turn in turns:
        so_far.update(turn.to_bytes(8, "little", signed=True))
        names.append(so_far.copy().hexdigest()[:32])
    return names


def merge_range(paths: list[dict], first_round: bool, last_round: bool) -> tuple[list[dict], list[dict]]:
    """The finished nodes of one range of sorted paths, and the paths that go on to the next round."""
    tree = SearchTree()
    nodes_of = [[]] * len(paths)
    for i in middle_first(len(paths)):
        nodes_of[i] = tree.insert(paths[i]["turns"], paths[i]["lengths"])
    found = [{"depth": depth, "n_convs": 0, "conv_id": None, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends": None}
             for depth in tree.depth]

    def add(node: int, part: dict) -> None:
        total = found[node]
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            total[name] += part[name]
        total["conv_id"] = min((c for c in (total["conv_id"], part["conv_id"]) if c is not None), default=None)

    for path, nodes in zip(paths, nodes_of):
        for part in path["parts"]:
            node = nodes[part["depth"]]
            add(node, part)
            found[node]["ends"] = found[node]["ends"] or part["ends"]

    edges = [] if last_round else [(paths[0], nodes_of[0]), (paths[-1], nodes_of[-1])]
    unfinished = {node for _, nodes in edges for node in nodes}
    for node in range(len(found) - 1, -1, -1):  # a node is always younger than the one it continues
        if node not in unfinished:
            total = found[node]
            total["n_leaves"] = total["n_leaves"] if total["n_children"] else 1
            total["saved_tokens"] += (total["n_convs"] - 1) * tree.length[node]
            if node:
                add(tree.parent[node], total | {"n_children": 1})

    # Nodes that are finished in another round than those they continue find them by name.
    named = edges if first_round else zip(paths, nodes_of)
    names = {node: name for path, nodes in named for node, name in zip(nodes, _names(path["turns"]))}
    finished = []
    for node, total in enumerate(found):
        if node not in unfinished:
            waits = tree.parent[node] in unfinished
            finished.append(total | {"parent_conv_id": None if waits or not node else found[tree.parent[node]]["conv_id"],
                                     "node": names.get(node), "parent": names[tree.parent[node]] if waits else None})
    onward, told = [], set()
    for path, nodes in edges:
        parts = [found[node] for node in nodes if node not in told]
        told.update(nodes)
        onward += [path | {"parts": parts}] if parts else []
    return finished, onward


def _merge(first_round: bool, last_round: bool, range_turns: int, range_lists: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merged(paths: list[dict]) -> pa.RecordBatch:
        finished, onward = merge_range(paths, first_round, last_round)
        return pa.RecordBatch.from_arrays([pa.array(finished + [None] * len(onward), NODE), pa.array([None] * len(finished) + onward, PATH)],
                                          ["finished", "onward"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, turns = [], 0
        for batch in batches:
            for path in batch.to_pylist():
                paths.append(path)
                turns += len(path["turns"])
                if turns >= range_turns and len(paths) >= range_lists and not last_round:
                    yield merged(paths)
                    paths, turns = [], 0
        if paths:
            yield merged(paths)

    return ranges


def _one_path_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of equal conversations, sorted by name and block, as one path for each name."""
    name, path, digest = None, None, None

    def ended() -> pa.RecordBatch:
        path["parts"][0]["ends"] = digest.hexdigest()
        return pa.RecordBatch.from_pylist([path], pa.schema(list(PATH)))

    for batch in batches:
        for block in batch.to_pylist():
            ids = ",".join(map(str, block["ids"])).encode()
            if block["name"] == name:
                path["parts"][0]["n_convs"] += len(block["ids"])
                digest.update(b"," + ids)
                continue
            if path:
                yield ended()
            name, digest = block["name"], hashlib.sha256(ids)
            part = {"depth": len(block["turns"]), "n_convs": len(block["ids"]), "conv_id": block["ids"][0], "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
            path = {"turns": block["turns"], "lengths": block["lengths"], "parts": [part]}
    if path:
        yield ended()


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None, scratch: Scratch) -> DataFrame:
    """The numbered turns of each distinct conversation, with its members as the part where it ends."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    said = scratch.keep(turns.where("conv_id is not null").select(
        "conv_id", F.row_number().over(order).alias("nr"), F.length(text).cast("long").alias("length"),
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("said")))
    numbers = scratch.keep(said.select("said").distinct().select("said", F.monotonically_increasing_id().alias("number")))
    coded = said.join(numbers, "said").select("conv_id", F.struct("nr", "number", "length").alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    lists = coded.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.shiftright("conv_id", BLOCK_BITS).alias("block"), F.col("turns.number").alias("turns"), F.col("turns.length").alias("lengths"),
        F.sha2(F.concat_ws(",", F.col("turns.number").cast("array<string>")), 256).alias("name"))
    blocks = lists.groupBy("name", "block").agg(F.first("turns").alias("turns"), F.first("lengths").alias("lengths"),
                                                F.array_sort(F.collect_list("conv_id")).alias("ids"))
    return blocks.repartition("name").sortWithinPartitions("name", "block").mapInArrow(_one_path_each, PATH_SCHEMA)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS,
                range_lists: int = RANGE_LISTS) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    conv_id is the smallest member, a conversation that begins so, and parent_conv_id that of the
    beginning one turn shorter (null for the empty one); depth counts turns; n_convs, n_children and
    n_leaves count members, direct continuations and beginnings below that nothing continues;
    saved_tokens is what this and all longer beginnings save when stored once, in characters; ends
    is the SHA-256 digest of the comma-joined ids of the members that say nothing more, null if none.

    turns: conv_id, turn, role, text; other columns are ignored. Null roles and texts are empty.
    Turns come in order of ``turn``, nulls first, and at equal numbers by role and text; repeated
    rows stay repeated turns. Rows without a conv_id belong to no conversation. ``conversations``
    (conv_id) adds those without any turn. Without any conversation there are no rows.
    """
    with Scratch(turns.sparkSession, "prefix-trie") as scratch:
        paths, first_round, last_round = scratch.keep(distinct_conversations(turns, conversations, scratch)), True, False
        rounds = []
        while not last_round:
            size = paths.agg(F.sum(F.size("turns")).alias("turns"), F.count("*").alias("lists")).first()
            last_round = (size.turns or 0) <= range_turns or size.lists <= range_lists
            # Two paths remain of each range, so later rounds need enough of them in every one.
            parts = [] if first_round else [min(size.turns // range_turns, size.lists // range_lists)]
            dealt = paths.coalesce(1) if last_round else paths.repartitionByRange(*parts, "turns")
            merged = scratch.keep(dealt.sortWithinPartitions("turns").mapInArrow(
                _merge(first_round, last_round, range_turns, range_lists), ROUND_SCHEMA))
            rounds.append(merged.where("finished is not null").select("finished.*"))
            paths, first_round = merged.where("onward is not null").select("onward.*"), False
        nodes = reduce(DataFrame.union, rounds)
        continued = nodes.where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("continues"))
        waiting = nodes.where("parent is not null").join(continued, "parent").withColumn("parent_conv_id", F.col("continues"))
        columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
        return nodes.where("parent is null").select(columns).union(waiting.select(columns)).checkpoint()


def trie_digests(nodes: DataFrame) -> DataFrame:
    """The nodes with ends_sha256, the digest of an empty text where no conversation ends."""
    return nodes.withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256))).drop("ends")

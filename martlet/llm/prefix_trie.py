"""Prefix trie of conversations, built as adaptive radix trees.

Every turn becomes an id of fixed width, a digest of its role and text, so a
conversation is one string of bytes that sorts by its turns.  The strings are
dealt out in ranges of that order.  A task builds a radix tree over its range:
inner nodes grow through three layouts as children are added, and a run of bytes
without a branch is kept as one edge.  Only depths that end a turn are nodes of
the result.

A subtree lies in one task, except along the first and the last string of each
range.  The nodes there ("open" ones) are few; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martlet.llm.storage import stored

WIDTH = 16  # bytes of a turn's id
RANGE_ROWS = 50_000  # conversations aimed at in one task's tree

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class Node:
    """A tree node: the bytes leading to it, its children and the rows that end here."""

    __slots__ = ("edge", "row", "ends", "index", "kids")

    def __init__(self, edge: bytes, row: int):
        self.edge, self.row, self.ends = edge, row, []
        # Up to 16 children: their bytes in a row.  Up to 48: 256 places that
        # point at them.  More: ``kids`` itself has 256 places.
        self.index, self.kids = bytearray(), []

    def place(self, byte: int) -> int:
        """Where the child for ``byte`` stands in ``kids``, or -1."""
        if len(self.kids) == 256:
            return byte if self.kids[byte] else -1
        return self.index[byte] - 1 if len(self.index) == 256 else self.index.find(byte)

    def add(self, byte: int, child: Node) -> None:
        """Add a child for a byte that has none, in a larger layout if this one is full."""
        if len(self.kids) == 48:
            places = {value: self.kids[at - 1] for value, at in enumerate(self.index) if at}
            self.kids, self.index = [places.get(value) for value in range(256)], bytearray()
        elif len(self.kids) == 16:
            wide = bytearray(256)
            for at, value in enumerate(self.index):
                wide[value] = at + 1
            self.index = wide
        if len(self.kids) == 256:
            self.kids[byte] = child
            return
        self.kids.append(child)
        if len(self.index) == 256:
            self.index[byte] = len(self.kids)
        else:
            self.index.append(byte)


def _shared(edge: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``edge`` ``key`` repeats from ``at`` on."""
    if key.startswith(edge, at):
        return len(edge)
    low, high = 0, min(len(edge), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(edge[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, row: int) -> None:
    """Add the string ``key`` of ``row``."""
    node, at = root, 0
    while at < len(key):
        place = node.place(key[at])
        if place < 0:
            leaf = Node(key[at:], row)
            node.add(key[at], leaf)
            node = leaf
            break
        child = node.kids[place]
        same = _shared(child.edge, key, at)
        if same < len(child.edge):
            upper = Node(child.edge[:same], child.row)
            child.edge = child.edge[same:]
            upper.add(child.edge[0], child)
            node.kids[place] = child = upper
        node, at = child, at + same
    node.ends.append(row)


def turn_nodes(root: Node, width: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """parent, depth in turns, a row that passes through, and the rows ending there.

    Parents come before their children and are named by their position.
    """
    yield -1, 0, root.row, root.ends
    count, waiting = 1, [(child, 0, 0) for child in root.kids if child]
    while waiting:
        node, start, parent = waiting.pop()
        end = start + len(node.edge)
        for depth in range(start // width + 1, end // width + 1):
            yield parent, depth, node.row, node.ends if depth * width == end else []
            parent, count = count, count + 1
        waiting += [(child, end, parent) for child in node.kids if child]


def _digest(parent: bytes, turn: bytes) -> bytes:
    """Name of the node that ``turn`` leads to from the node ``parent``."""
    return hashlib.blake2b(parent + turn, digest_size=16).digest()


def _range_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of one range of conversations, given in order of ``key`` and conv_id."""
    ids, keys, words = [], [], []
    root = Node(b"", 0)
    for batch in batches:
        for conv_id, key, counts in zip(batch["conv_id"], batch["key"], batch["words"]):
            insert(root, key, len(ids))
            ids.append(conv_id)
            keys.append(key)
            words.append(counts)
    if not ids:
        return
    nodes = list(turn_nodes(root, WIDTH))
    size = len(nodes)
    # Nodes on the way to the first or last string may go on in other ranges.
    names: list[bytes | None] = [None] * size
    on_first, on_last = bytearray(size), bytearray(size)
    names[0], on_first[0], on_last[0] = b"", 1, 1
    least, convs, kids, leaves, saved, own_words = ([0] * size for _ in range(6))
    for at, (parent, depth, row, ends) in enumerate(nodes):
        least[at], convs[at] = min((ids[x] for x in ends), default=np.iinfo(np.int64).max), len(ends)
        if depth:
            own_words[at] = int(words[row][depth - 1])
            if names[parent] is not None:
                cut = slice((depth - 1) * WIDTH, depth * WIDTH)
                turn = keys[row][cut]
                on_first[at] = on_first[parent] and turn == keys[0][cut]
                on_last[at] = on_last[parent] and turn == keys[-1][cut]
                if on_first[at] or on_last[at]:
                    names[at] = _digest(names[parent], turn)
    for at in range(size - 1, -1, -1):
        parent, is_open = nodes[at][0], names[at] is not None
        if not is_open:
            leaves[at] = leaves[at] or 1
            saved[at] += (convs[at] - 1) * own_words[at]
        if parent >= 0:
            least[parent] = min(least[parent], least[at])
            convs[parent] += convs[at]
            if not is_open:  # open children are counted once, after all ranges are known
                kids[parent] += 1
                leaves[parent] += leaves[at]
                saved[parent] += saved[at]
    for start in range(0, size, 10_000):
        part = range(start, min(size, start + 10_000))
        ends = [",".join(str(ids[x]) for x in nodes[at][3]) for at in part]
        parents = [nodes[at][0] for at in part]
        yield pd.DataFrame({
            "conv_id": [least[at] for at in part], "depth": [nodes[at][1] for at in part],
            "parent_conv_id": pd.array([None if x < 0 or names[x] is not None else least[x] for x in parents],
                                       "Int64"),
            "n_convs": [convs[at] for at in part], "n_children": [kids[at] for at in part],
            "n_leaves": [leaves[at] for at in part], "saved_tokens": [saved[at] for at in part],
            "ends_sha256": [None if names[at] is not None else hashlib.sha256(x.encode()).hexdigest()
                            for at, x in zip(part, ends)],
            "words": [own_words[at] for at in part], "node": [names[at] for at in part],
            "parent": [names[x] if x >= 0 else None for x in parents],
            "ends": [x if names[at] is not None and x else None for at, x in zip(part, ends)]})


def _upward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hand the open nodes' figures up to their parents, the deepest nodes first."""
    found = list(batches)
    if not found:
        return
    batch = pd.concat(found, ignore_index=True)
    nodes = {row["node"]: row for row in batch.to_dict("records")}
    for row in sorted(nodes.values(), key=lambda x: -x["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        above = nodes.get(row["parent"]) if row["depth"] else None
        row["parent_conv_id"] = above["conv_id"] if above else None
        if above:
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    done = pd.DataFrame(list(nodes.values()), columns=[*batch.columns, "parent_conv_id"])
    yield done.astype({"parent_conv_id": "Int64"})


def _hashed_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash each node's list of ids, which arrives in order and in pieces."""
    node, running = None, None
    for batch in batches:
        done = []
        for name, ends in zip(batch["node"], batch["ends"]):
            if name != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = name, hashlib.sha256()
            else:
                running.update(b",")
            running.update(ends.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if running:
        yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are in order of ``turn`` (null first), equal numbers in order of the turn's id.
    A null role or text is empty, repeated rows are turns of their own, and rows
    without a conv_id belong to no conversation.  ``conversations`` (conv_id) names
    conversations that count even without a turn.  No conversation, no row.

    A node stands for the first ``depth`` turns of its members, the conversations
    that begin with them; the root has depth 0.  Result: conv_id (smallest member),
    depth, parent_conv_id (of the parent; null for the root), n_convs (members),
    n_children, n_leaves (nodes without children in the subtree, itself included),
    saved_tokens (words that need not be processed again: over the subtree, members
    less one times the words of the last text) and ends_sha256 (digest of the
    comma-joined ids of the members that end here).

    One conversation must fit in a task's memory.  The open nodes, which one task
    adds up, number at most twice the ranges times the turns of a conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct(F.col("turn"), F.substring(F.unhex(digest), 1, WIDTH).alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    # collect_list leaves out the nulls of conversations without turns.
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    strings = stored(whole.select(
        "conv_id", F.unhex(F.array_join(F.transform("said", lambda x: F.hex(x["id"])), "")).alias("key"),
        F.col("said.words").alias("words")), "conversations")
    spark = turns.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), strings.count() // RANGE_ROWS + 1)
    dealt = strings.repartitionByRange(ranges, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    found = stored(dealt.mapInPandas(
        _range_nodes, f"{_NODE}, ends_sha256 string, words long, node binary, parent binary, ends string"), "trie")

    parts = found.where("node IS NOT NULL")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"),
                                                          F.max("words").alias("words"), *sums)
    ends = (parts.where("ends IS NOT NULL").select("node", "ends", F.substring_index("ends", ",", 1).cast("long").alias("first"))
            .repartition("node").sortWithinPartitions("node", "first")
            .mapInPandas(_hashed_ends, "node binary, ends_sha256 string"))
    above = StructType([*merged.schema.fields, StructField("parent_conv_id", LongType())])
    opened = stored(merged.repartition(1).mapInPandas(_upward, above)
                    .join(ends, "node", "left")
                    .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "open")
    closed = found.where("node IS NULL")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               "ends_sha256"]
    parents = opened.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (closed.where("parent IS NULL").select(columns)
            .unionByName(closed.where("parent IS NOT NULL").drop("parent_conv_id").join(parents, "parent")
                         .select(columns))
            .unionByName(opened.select(columns)))

"""Prefix trie of conversations: which openings are shared, by whom, and what sharing saves.

Conversations that open with the same turns can share the work done on them.
Each different opening of ``d`` turns is a node at depth ``d``.

1. Turns are dictionary-encoded: each different (role, text) becomes one number.
2. Equal conversations become one sequence, and the sequences are dealt to range
   shards, so that shared openings lie side by side.
3. Each shard builds ternary search trees, inserting medians first to keep
   them balanced, and walks each tree once from the last node to the first to sum up
   members, leaves and savings.
4. Only openings that reach over the boundary of two trees are in both.  As each
   tree knows how many turns it shares with its neighbours, its sums count
   such an opening once over all, and merging is an addition.

Very long conversations are cut into blocks of turns.  The blocks that follow the
same opening form a trie of their own, which hands its sums to the node it hangs from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import blake2b, sha256
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.ordering import dense_ids, materialize

# Turns of a conversation that one trie covers; the rest follow in tries below it.
BLOCK_TURNS = 4096
# A shard starts a new tree after this many turns.
TREE_TURNS = 1 << 19
# Ids of a node's conversations are joined to text in ranges of this many ids.
ID_RANGE = 1024

_NODE = pa.schema(
    [
        ("key", pa.binary()),
        ("parent_key", pa.binary()),
        ("root", pa.string()),
        ("depth", pa.int64()),
        ("conv_id", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
    ]
)


class TernaryTree:
    """Sequences by their elements; node 0 stands before every first element.

    A node has an element, lower and higher alternatives to it, and what follows it.
    """

    def __init__(self) -> None:
        self.element, self.parent = [None], [0]
        self.lower, self.higher, self.follower = [0], [0], [0]

    def insert(self, sequence: list) -> list[int]:
        """The nodes of ``sequence``; new ones are numbered after all others."""
        path, parent = [], 0
        for element in sequence:
            links, holder = self.follower, parent
            while (node := links[holder]) and self.element[node] != element:
                links, holder = self.lower if element < self.element[node] else self.higher, node
            if not node:
                node = links[holder] = len(self.element)
                self.element.append(element)
                self.parent.append(parent)
                for link in (self.lower, self.higher, self.follower):
                    link.append(0)
            path.append(node)
            parent = node
        return path


def medians(n: int) -> Iterator[int]:
    """``0 .. n - 1``, the middle of each range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def _tree_nodes(rows: list[dict], before: int, after: int) -> pa.RecordBatch:
    """The nodes of a tree over ``rows``, which are sorted.

    ``before`` and ``after`` count the elements that the first sequence shares with the one
    before it, and the last with the one after it.
    """
    tree = TernaryTree()
    length, depth = [0], [0]
    paths = {}
    ends = {}
    for i in medians(len(rows)):
        row, known = rows[i], len(tree.element)
        path = tree.insert([row["root"], *row["ids"]])
        added = len(tree.element) - known
        length += [0, *row["lengths"]][len(path) - added :]
        depth += range(len(path) - added, len(path))
        ends[path[-1]] = row
        if i in (0, len(rows) - 1):
            paths[i] = path
    first_path, last_path = paths[0], paths[len(rows) - 1]
    counted_before = set(first_path[:before])
    n = len(tree.element)
    members, children, leaves, saved = [0] * n, [0] * n, [0] * n, [0] * n
    conv_id = [None] * n
    for node in range(n - 1, 0, -1):
        row, parent, new = ends.get(node), tree.parent[node], node not in counted_before
        if row:
            members[node] += row["n_convs"]
            conv_id[node] = row["conv_id"] if conv_id[node] is None else min(conv_id[node], row["conv_id"])
            if row["n_leaves"] is not None:
                children[node], leaves[node] = row["n_children"], row["n_leaves"]
                saved[node] += row["saved_tokens"]
            elif not children[node] and not (node == last_path[-1] and after == len(last_path)):
                leaves[node] = 1
        saved[node] += (members[node] - new) * length[node]
        if conv_id[parent] is None or conv_id[node] < conv_id[parent]:
            conv_id[parent] = conv_id[node]
        members[parent] += members[node]
        children[parent] += new
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
    keys: list[bytes | None] = [None] * n
    for path, shared in ((first_path, before), (last_path, after)):
        state = blake2b(digest_size=16)
        for node in path[:shared]:
            state.update(repr(tree.element[node]).encode() + b",")
            keys[node] = state.digest()
    inner = range(1, n)
    columns = [
        [keys[i] for i in inner],
        [keys[tree.parent[i]] for i in inner],
        [tree.element[i] if not depth[i] else None for i in inner],
        depth[1:],
        conv_id[1:],
        [conv_id[tree.parent[i]] if depth[i] and keys[tree.parent[i]] is None else None for i in inner],
        members[1:],
        children[1:],
        leaves[1:],
        saved[1:],
        [ends[i]["ends_sha256"] if i in ends else None for i in inner],
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODE)], schema=_NODE)


def _shard_nodes(parts: Iterator[pa.RecordBatch], tree_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of every tree of the shards in ``parts``, which arrive sorted."""
    held, turns, before = [], 0, 0
    for part in parts:
        for row in part.to_pylist():
            if not held:
                before = row["before"]
            elif row["shard"] != held[-1]["shard"]:
                yield _tree_nodes(held, before, held[-1]["after"])
                held, turns, before = [], 0, row["before"]
            elif turns >= tree_turns:
                last = held[-1]
                pairs = zip([last["root"], *last["ids"]], [row["root"], *row["ids"]])
                shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], pairs))
                yield _tree_nodes(held, before, shared)
                held, turns, before = [], 0, shared
            held.append(row)
            turns += len(row["ids"]) + 1
    if held:
        yield _tree_nodes(held, before, held[-1]["after"])


def _shared(left: Column, right: Column) -> Column:
    """How many elements two different sequences share from the start, the root included."""
    differs = F.zip_with(left["ids"], right["ids"], lambda a, b: ~a.eqNullSafe(b))
    shared = F.array_position(differs, F.lit(True)).cast("int")
    return F.when(left["root"] == right["root"], shared).otherwise(0)


def _trie(sequences: DataFrame, tree_turns: int) -> DataFrame:
    """The merged nodes of different ``sequences``, the roots among them at depth 0."""
    ranged = materialize(
        sequences.repartitionByRange("root", "ids")
        .sortWithinPartitions("root", "ids")
        .withColumn("shard", F.spark_partition_id())
    )
    place = F.struct("root", "ids")
    by_shard = Window.orderBy("shard")
    # One row for each range partition, with two counts: small enough to broadcast at any size.
    edges = (
        ranged.groupBy("shard")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .select(
            "shard",
            F.coalesce(_shared(F.lag("last").over(by_shard), F.col("first")), F.lit(0)).alias("before"),
            F.coalesce(_shared(F.col("last"), F.lead("first").over(by_shard)), F.lit(0)).alias("after"),
        )
    )
    nodes = materialize(
        ranged.join(F.broadcast(edges), "shard")
        .repartition("shard")
        .sortWithinPartitions("shard", "root", "ids")
        .mapInArrow(partial(_shard_nodes, tree_turns=tree_turns), ", ".join(f"{f.name} {_SQL_TYPES[f.type]}" for f in _NODE))
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = materialize(
        nodes.where(F.col("key").isNotNull())
        .groupBy("key", "parent_key", "root", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
    )
    every = nodes.where(F.col("key").isNull()).unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    below_merged = every.where(F.col("parent_key").isNotNull()).join(parents, "parent_key")
    return every.where(F.col("parent_key").isNull()).unionByName(
        below_merged.withColumn("parent_conv_id", F.col("found")).drop("found")
    )


_SQL_TYPES = {pa.binary(): "binary", pa.string(): "string", pa.int64(): "long"}


def _id_digests(ends: DataFrame) -> DataFrame:
    """``(path, ends_sha256)``: a digest of the sorted, comma-joined ids of the conversations that end at a node.

    Ids are joined in ranges first; the digest then takes one range after the
    other, so that a node with very many conversations is never held whole.
    """

    def digests(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, None
        for part in parts:
            done = []
            for row in part.to_pylist():
                if row["path"] != path:
                    if state:
                        done.append((path, state.hexdigest()))
                    path, state = row["path"], sha256(row["listed"].encode())
                else:
                    state.update(b"," + row["listed"].encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([state.hexdigest()])], ["path", "ends_sha256"])

    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return (
        ends.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
        .agg(F.array_join(ids, ",").alias("listed"))
        .repartition("path")
        .sortWithinPartitions("path", "part")
        .select("path", "listed")
        .mapInArrow(digests, "path string, ends_sha256 string")
    )


def _blocks(turns: DataFrame, conversations: DataFrame | None, block_turns: int) -> tuple[DataFrame, int]:
    """``(conv_id, level, root, path, ids, lengths, ends)`` per block of turns, and the last level.

    ``root`` names all turns before the block and ``path`` those up to its end.  The last
    block of a conversation, which ``ends`` marks, has fewer turns than the others, maybe none.
    """
    dictionary = dense_ids(turns.select("digest").distinct(), ["digest"], "id")
    encoded = dense_ids(
        turns.join(dictionary, "digest").select("conv_id", "turn", "id", "length"), ["conv_id", "turn", "id"], "n"
    )
    sizes = encoded.groupBy("conv_id").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("turns"))
    if conversations is not None:
        sizes = conversations.join(sizes, "conv_id", "full").fillna(0, ["turns"])
    sizes = materialize(sizes)
    last = (sizes.agg(F.max("turns")).first()[0] or 0) // block_turns
    placed = encoded.join(sizes, "conv_id").select("conv_id", (F.col("n") - F.col("first")).alias("at"), "id", "length")
    nothing = F.lit(None).cast("long")
    ends = sizes.select("conv_id", F.col("turns").alias("at"), nothing.alias("id"), nothing.alias("length"))
    turn = F.when(F.col("id").isNotNull(), F.struct("at", "id", "length"))
    blocks = (
        placed.union(ends)
        .groupBy("conv_id", F.floor(F.col("at") / block_turns).alias("level"))
        .agg(F.array_sort(F.collect_list(turn)).alias("t"), F.bool_or(F.col("id").isNull()).alias("ends"))
        .select("conv_id", "level", "ends", F.col("t.id").alias("ids"), F.col("t.length").alias("lengths"))
    )
    # Two hashes of each block, joined over all blocks so far.
    own = [F.xxhash64(F.lit(k), "level", "ids") for k in (1, 2)]
    so_far = Window.partitionBy("conv_id").orderBy("level")
    through = [F.bit_xor(h).over(so_far) for h in own] if last else own
    blocks = blocks.select(
        "*",
        F.concat_ws(":", *[F.hex(t.bitwiseXOR(h)) for t, h in zip(through, own)]).alias("root"),
        F.concat_ws(":", *[F.hex(t) for t in through]).alias("path"),
    )
    return materialize(blocks), last


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    block_turns: int = BLOCK_TURNS,
    tree_turns: int = TREE_TURNS,
) -> DataFrame:
    """One row per node: each different sequence of the first ``depth`` turns of a conversation.

    ``conv_id`` is the node's smallest conversation, ``parent_conv_id`` that of the
    node one turn up; ``n_convs`` conversations start with the node's turns;
    ``n_children`` nodes follow it directly.  Over the node and all below it,
    ``n_leaves`` counts nodes without children, and ``saved_tokens`` the code points of
    last turns that would be worked on once instead of for each conversation.
    ``ends_sha256`` covers the ids of conversations with no further turn.

    Turns follow by number, a null one first, and equal numbers in a fixed order; a
    repeated row is a turn of its own.  A null role or text is empty.  Turns
    without a conversation are left out.  ``conversations`` may list ids that have no
    turns.  Without any conversation the result is empty.
    """
    name, body = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    said = F.concat(F.char_length(name).cast("string"), F.lit(":"), name, body)
    rows = materialize(
        turns.where(F.col(conv_id).isNotNull()).select(
            F.col(conv_id).cast("long").alias("conv_id"),
            F.col(turn).alias("turn"),
            F.unhex(F.left(F.sha2(said, 256), F.lit(32))).alias("digest"),
            F.char_length(body).cast("long").alias("length"),
        )
    )
    if conversations is not None:
        conversations = conversations.select(F.col(conv_id).cast("long").alias("conv_id")).dropna().distinct()
    blocks, last = _blocks(rows, conversations, block_turns)
    sums = ("n_children", "n_leaves", "saved_tokens")
    below, levels = None, []
    for level in range(last, -1, -1):
        here = blocks.where(F.col("level") == level)
        sequences = here.groupBy("root", "path").agg(
            F.first("ids").alias("ids"),
            F.first("lengths").alias("lengths"),
            F.count(F.lit(1)).alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
        )
        ended = _id_digests(here.where("ends").select("path", "conv_id"))
        if below is None:
            sequences = sequences.join(ended, "path", "left")
            sequences = sequences.select("*", *[F.lit(None).cast("long").alias(c) for c in sums])
        else:
            ended = ended.select("*", *[F.lit(None).cast("long").alias(c) for c in sums])
            sequences = sequences.join(ended.unionByName(below), "path", "left")
        nodes = _trie(sequences.drop("path"), tree_turns)
        below = nodes.where(F.col("depth") == 0).select(F.col("root").alias("path"), "ends_sha256", *sums)
        if level:
            nodes = nodes.where(F.col("depth") > 0).withColumn("depth", F.col("depth") + level * block_turns)
        levels.append(nodes)
    return reduce(DataFrame.unionByName, levels).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

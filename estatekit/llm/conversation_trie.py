"""The prefix trie of conversations: which of them start with the same turns.

Conversations are sorted by their turns, so those that share a prefix stand together.
LCP is the number of turns that a conversation shares with the one before it. A prefix
of length d covers the neighbours up to which the least LCP stays at d or more. With a
sparse table of range minima, binary searches find both ends of that interval for all
prefixes at once, each on its own.

The sorted order is cut into runs that one task handles each. A run only needs to know
how many turns it shares with its neighbours. Prefixes that reach over a run's edge
leave partial sums, which are added up afterwards; a prefix of any size is thus spread
over as many tasks as it has runs.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatekit.llm import common

# A run ends after this many conversations or turns.
RUN_CONVERSATIONS = 1 << 17
RUN_TURNS = 1 << 20
DIGEST = 16

RUN_SCHEMA = "part int, number int, conv_ids binary, depths binary, digests binary, lengths binary, first binary, last binary"
NODE_SCHEMA = ("key binary, depth long, conv_id long, parent_conv_id long, parent_key binary, n_convs long, n_children long, "
               "n_leaves long, saved_tokens long, ends_sha256 string, ends string, part int, number int")


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """The sparse table: level k holds the least of every 2**k neighbours."""
    levels = [values]
    while 2 << (k := len(levels) - 1) <= len(values):
        levels.append(np.minimum(levels[k][:-(1 << k)], levels[k][1 << k:]))
    return levels


def extents(lcp: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row, and the row behind the last one, of those that share ``depth`` turns with ``row``."""
    left, right = row.copy(), row.copy()
    for k in reversed(range(len(lcp))):
        level, step = lcp[k], 1 << k
        wider = (left >= step) & (level[np.maximum(left - step + 1, 0)] >= depth)
        left = np.where(wider, left - step, left)
        wider = (right + step < len(lcp[0])) & (level[np.minimum(right + 1, len(level) - 1)] >= depth)
        right = np.where(wider, right + step, right)
    return left, right + 1


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Turns that two sequences of digests have in common at their start; -1 if either is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // DIGEST
    x, y = (np.frombuffer(s[:n * DIGEST], np.uint64).reshape(-1, DIGEST // 8) for s in (a, b))
    differ = (x != y).any(1)
    return int(differ.argmax()) if differ.any() else n


def sorted_runs(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Conversations as digests and lengths of their turns, sorted by the digests and cut into runs."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    of_turn = F.struct(F.col("turn"), digest.alias("digest"), F.length(text).alias("length"))
    rows = turns.select("conv_id", of_turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    grouped = (rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
               .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
               .select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.length").alias("lengths")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            row = {"part": part, "number": number, "conv_ids": np.array([c for c, _, _ in held], np.int64).tobytes(),
                   "depths": np.array([len(n) for _, _, n in held], np.int64).tobytes(),
                   "digests": b"".join(d for _, d, _ in held),
                   "lengths": np.array([x for _, _, n in held for x in n], np.int64).tobytes(),
                   "first": held[0][1], "last": held[-1][1]}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for conv_id, digests, lengths in zip(*(column.to_pylist() for column in batch.columns)):
                held.append((conv_id, b"".join(digests), lengths))
                size += len(lengths)
                if len(held) >= RUN_CONVERSATIONS or size >= RUN_TURNS:
                    yield close()
                    number, held, size = number + 1, [], 0
        if held:
            yield close()

    arrow = pa.schema([(n, pa.int32() if t == "int" else pa.binary()) for n, t in map(str.split, RUN_SCHEMA.split(", "))])
    return common.stored(grouped.repartitionByRange("digests", "conv_id").sortWithinPartitions("digests", "conv_id")
                         .mapInArrow(pack, RUN_SCHEMA), "sorted-conversations")


def edges(runs: DataFrame) -> DataFrame:
    """``part, number, before, after``: the turns that each run shares with the runs next to it."""
    order = Window.orderBy("part", "number")  # over one short row for each run

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, number, *ends = (c.to_pylist() for c in batch.columns)
            rows = [(shared_turns(last, first), shared_turns(own_last, following)) for last, first, own_last, following in zip(*ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1))],
                                             names=["part", "number", "before", "after"])

    return (runs.select("part", "number", F.lag("last").over(order).alias("before"), "first", "last",
                        F.lead("first").over(order).alias("after"))
            .mapInArrow(compare, "part int, number int, before long, after long"))


def prefix_keys(path: bytes) -> list[bytes]:
    """A short name for each prefix of a sequence of digests, from the empty one on."""
    state = hashlib.md5()
    keys = [state.digest()]
    for i in range(0, len(path), DIGEST):
        state.update(path[i:i + DIGEST])
        keys.append(state.digest())
    return keys


def run_nodes(run: dict) -> pa.RecordBatch:
    """The trie's nodes within one run, those that reach over its edges with a key."""
    ids, depths, lengths = (np.frombuffer(run[c], np.int64) for c in ("conv_ids", "depths", "lengths"))
    digests = np.frombuffer(run["digests"], np.uint64).reshape(-1, DIGEST // 8)
    n, start = len(ids), np.cumsum(depths) - depths

    # LCP of each row with the one before: the first place where they differ.
    row_of = np.repeat(np.arange(n), depths)
    place = np.arange(len(digests)) - start[row_of]
    paired = (row_of > 0) & (place < depths[row_of - 1])
    other = np.where(paired, start[row_of - 1] + place, 0)
    differ = np.flatnonzero(~paired | (digests != digests[other]).any(1))
    lcp = depths.copy()
    rows, first = np.unique(row_of[differ], return_index=True)
    lcp[rows] = place[differ[first]]
    lcp[0] = -1
    minima = range_minima(lcp)

    # A node is listed at its first row; the run's first row lists all of its prefixes.
    opened = depths - lcp
    at = np.cumsum(opened) - opened
    row = np.repeat(np.arange(n), opened)
    depth = np.arange(len(row)) - at[row] + lcp[row] + 1
    _, end = extents(minima, row, depth)
    above, _ = extents(minima, row, depth - 1)
    parent = np.where(depth > 0, at[above] + depth - 1 - (lcp[above] + 1), -1)
    started = (row > 0) | (depth > run["before"])
    reaches_out = ((row == 0) & ~started) | ((end == n) & (depth <= run["after"]))

    total = lambda values: np.concatenate([[0], np.cumsum(values)])
    children = np.bincount(parent[started & (depth > 0)], minlength=len(row))
    leaf = np.append(lcp[1:], run["after"]) < depths
    leaves = total(leaf)
    # Turns of all members below the prefix, less the distinct ones that start in this run.
    read = total(lengths)
    all_turns = total(read[start + depths] - read[start])
    own = np.where(depth > 0, np.append(lengths, 0)[np.minimum(start[row] + depth - 1, len(lengths))], 0)
    distinct = total(np.where(started, own, 0))
    shared = np.where(depth > 0, read[np.maximum(start[row] + depth - 1, 0)] - read[start[row]], 0)
    saved = (all_turns[end] - all_turns[row] - (end - row) * shared) - (distinct[np.append(at, len(row))[end]] - distinct[:-1])

    # Members that end at the node are its first rows.
    level = range_minima(ids)
    k = np.frexp(end - row)[1] - 1
    least = np.empty(len(row), np.int64)
    for size in np.unique(k):
        these = k == size
        least[these] = np.minimum(level[size][row[these]], level[size][end[these] - (1 << int(size))])
    same = np.flatnonzero((depths[1:] != depths[:-1]) | (lcp[1:] != depths[1:])) + 1
    last_same = np.append(same, n)[np.searchsorted(same, np.arange(n), "right")]

    # A node that reaches out lies on the path of the run's first row or of its last one.
    paths = [prefix_keys(run[end_]) if reaches_out.any() else [] for end_ in ("first", "last")]
    key = [paths[r > 0][d] if out else None for r, d, out in zip(row.tolist(), depth.tolist(), reaches_out.tolist())]
    nothing = hashlib.sha256(b"").hexdigest()
    ends = [",".join(map(str, ids[r:last_same[r]].tolist())) if d == depths[r] else ""
            for r, d in zip(row.tolist(), depth.tolist())]
    inside = ~reaches_out
    parent_out = (depth > 0) & reaches_out[parent]
    columns = {
        "key": key, "depth": depth, "conv_id": least,
        "parent_conv_id": pa.array(least[parent], mask=(depth == 0) | parent_out),
        "parent_key": [key[p] if out else None for p, out in zip(parent.tolist(), parent_out.tolist())],
        "n_convs": end - row, "n_children": children, "n_leaves": leaves[end] - leaves[row], "saved_tokens": saved,
        "ends_sha256": [(hashlib.sha256(e.encode()).hexdigest() if e else nothing) if i else None for e, i in zip(ends, inside.tolist())],
        "ends": [None if i else e for e, i in zip(ends, inside.tolist())],
        "part": [run["part"]] * len(row), "number": [run["number"]] * len(row)}
    types = {"binary": pa.binary(), "string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    return pa.RecordBatch.from_arrays([columns[name] if isinstance(columns[name], pa.Array) else pa.array(columns[name], types[kind])
                                       for name, kind in map(str.split, NODE_SCHEMA.split(", "))],
                                      names=list(columns))


def ends_digests(open_nodes: DataFrame) -> DataFrame:
    """``key, ends_sha256`` of nodes that several runs share: a digest of their members' ids in order.

    The ids arrive as one text for each run and are hashed as they pass, so even a
    conversation that most others repeat needs no memory of its size.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, filled = None, hashlib.sha256(), False
        one = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])
        for batch in batches:
            for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != current:
                    if current is not None:
                        yield one()
                    current, state, filled = key, hashlib.sha256(), False
                if ends:
                    state.update((b"," if filled else b"") + ends.encode())
                    filled = True
        if current is not None:
            yield one()

    return (open_nodes.select("key", "ends", "part", "number").repartition("key").sortWithinPartitions("key", "part", "number")
            .select("key", "ends").mapInArrow(digest, "key binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``, NULL first, and a
    missing role or text is empty. ``conversations`` may list further ``conv_id``s that have no
    turns. Rows without a ``conv_id`` are left out; repeated rows are turns of their own.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` its parent's. ``n_convs`` counts the
    members, ``n_children`` and ``n_leaves`` the nodes below. ``saved_tokens`` are the code points
    that a cache of all prefixes saves in the subtree. ``ends_sha256`` digests the ids of
    members that end at the node. No conversations give no rows.
    """
    runs = sorted_runs(turns, conversations)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield run_nodes(batch.slice(i, 1).to_pylist()[0])

    nodes = common.stored(runs.join(edges(runs), ["part", "number"]).mapInArrow(build, NODE_SCHEMA), "trie")
    over_edges = nodes.where("key IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = common.stored(
        over_edges.groupBy("key").agg(F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                      F.max("parent_key").alias("parent_key"), *sums)
        .join(ends_digests(over_edges), "key"), "trie-edges")
    columns = ["depth", "conv_id", "parent_conv_id", "parent_key", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = (nodes.where("key IS NULL").select(columns)
             .unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns)))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    return every.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"), *columns[4:])

"""Conversations that begin alike, as a trie of their shared openings.

Each distinct sequence of first turns (speaker and text) is a node. Its
members are the conversations that begin with it, so a node with many members
is context that a cache computes once.

Turns are laid out in order, range-partitioned by conversation and turn, and
each gets a running digest of its conversation up to it; equal digests are one
node. Where a conversation goes on in the next task, the digest is carried
over by one small record per task, so a conversation of any length spreads.

Sums over subtrees come from an Euler tour: every node is an arc into it and
an arc out of it, linked in the order of a walk around the trie. Ranking that
list gives each arc its place and the leaves and savings before it, and a
subtree's share is the difference between its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.llm.linked_lists import sums_before
from cdclake.operators.ranking import dense_number
from cdclake.operators.sequence import sequence
from cdclake.session import written

# Odd multipliers of the two running digests, which are sums of turn hashes times powers of them, modulo 2 ** 64.
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
NODE = ["depth", "p1", "p2"]
# Conversation ids joined into one piece of text before they are hashed.
PIECE = 5_000


def _powers(exponents: np.ndarray) -> np.ndarray:
    return np.power(BASES, exponents.astype(np.uint64)[:, None])


def _running(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and digests of ordered turns, counted from the task's first turn of each conversation."""
    conv, depth, digest, opening = None, 0, np.zeros(2, np.uint64), True
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_pylist()
        new = np.array([depth == 0 or ids[0] != conv, *(a != b for a, b in zip(ids, ids[1:]))])
        if depth and new[0]:
            opening = False
        at, starts = np.arange(len(ids)), np.flatnonzero(new)
        start = np.maximum.accumulate(np.where(new, at, 0))
        carried = np.cumsum(new) == 0
        nth = at - start + 1 + np.where(carried, depth, 0)
        turns = np.column_stack([batch.column(h).to_numpy().view(np.uint64) for h in ("h1", "h2")]) * _powers(nth)
        upto = np.cumsum(turns, axis=0, dtype=np.uint64)
        base = np.where(carried[:, None], -digest, (upto - turns)[start])
        found = upto - base
        first = opening & (np.cumsum(new) - new[0] == 0)
        opening = bool(first[-1])
        conv, depth, digest = ids[-1], int(nth[-1]), found[-1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(nth), *(pa.array(x.view(np.int64)) for x in (*found.T.copy(), *(found - turns).T.copy())),
             batch.column("bytes"), pa.array(first), batch.column("task")],
            names=["conv_id", *NODE, "q1", "q2", "bytes", "opening", "task"])


def _carried_over(local: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Per task, depth and digests that its first conversation brings from earlier tasks, where it does."""
    order = F.struct(F.col("conv_id").isNotNull(), "conv_id", "depth")
    edges = local.groupBy("task").agg(
        F.max(F.when(F.col("opening"), F.col("conv_id"))), F.max_by(F.struct("conv_id", *NODE, "opening"), order))
    carried, (conv, depth, digest) = {}, (None, 0, np.zeros(2, np.uint64))
    for task, first, (last, own_depth, *own, opening) in sorted(edges.collect(), key=lambda row: row["task"]):
        own = np.array(own, np.int64).view(np.uint64)
        if depth and first == conv:
            carried[task] = depth, digest
            if opening:  # one conversation fills the task and may go on
                own_depth, own = own_depth + depth, digest + own * _powers(np.array([depth]))[0]
        conv, depth, digest = last, own_depth, own
    return carried


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, p1, p2, q1, q2, bytes``: each turn's opening, the one before it, and the size of its text."""
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    slim = turns.select("conv_id", "turn", F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit(1), *said).alias("h2"), F.octet_length(said[1]).cast("long").alias("bytes"))
    order = ["conv_id", "turn", "h1", "h2"]
    laid = slim.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id())
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, depth long, p1 long, p2 long, q1 long, q2 long, bytes long"
    local = written(laid.mapInArrow(_running, f"{schema}, opening boolean, task int"), "openings")
    carried = _carried_over(local)

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in ("conv_id", *NODE, "q1", "q2", "bytes")}
            opening, tasks = batch.column("opening").to_numpy(False), batch.column("task").to_numpy()
            for task in set(tasks[opening].tolist()) & carried.keys():
                (depth, digest), rows = carried[task], opening & (tasks == task)
                for names in (("p1", "p2"), ("q1", "q2")):
                    for name, power, before in zip(names, _powers(np.array([depth]))[0], digest):
                        own = columns[name].to_numpy().view(np.uint64)
                        columns[name] = pa.array(np.where(rows, before + own * power, own).view(np.int64))
                columns["depth"] = pa.array(columns["depth"].to_numpy() + np.where(rows, depth, 0))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return written(local.mapInArrow(joined, schema), "openings") if carried else local.drop("opening", "task")


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ordered ``depth, p1, p2, conv_id`` rows with the ids of one node joined in pieces."""
    for batch in batches:
        nodes = np.column_stack([batch.column(name).to_numpy() for name in NODE])
        cuts = [0, *(np.flatnonzero((nodes[1:] != nodes[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        pieces = [(at, min(at + PIECE, b)) for a, b in zip(cuts, cuts[1:]) for at in range(a, b, PIECE)]
        ids, starts = batch.column("conv_id").to_pylist(), [a for a, _ in pieces]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(column[starts]) for column in nodes.T), batch.column("conv_id").take(pa.array(starts, pa.int64())),
             pa.array([",".join("" if i is None else str(i) for i in ids[a:b]) for a, b in pieces], pa.string())],
            names=[*NODE, "conv_id", "ids"])


def _hashed_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of each node, which follow each other in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for *this, ids in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids"))):
            if this == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = this, hashlib.sha256(ids.encode())
        yield _hash_rows(done)
    if node:
        yield _hash_rows([(*node, state.hexdigest())])


def _hash_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip((*NODE, "ends_sha256"), row)) for row in rows],
        pa.schema([*((name, pa.int64()) for name in NODE), ("ends_sha256", pa.string())]))


def end_digests(ends: DataFrame) -> DataFrame:
    """``depth, p1, p2, ends_sha256``: digest of the ids, in order, of the conversations that end at a node."""
    order = [*NODE, "conv_id"]
    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _joined_ids, f"depth long, p1 long, p2 long, conv_id {dict(ends.dtypes)['conv_id']}, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(_hashed_ids, "depth long, p1 long, p2 long, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """``id, next, steps, leaves, saved``: the walk around the trie, arcs ``2 * node`` in and ``2 * node + 1`` out."""
    siblings = sequence(nodes.where("parent is not null").select("parent", "node"), "parent", ["node"], [])
    walked = nodes.join(siblings.select("node", F.col("_next.node").alias("sibling")), "node", "left")
    into = walked.select(
        (2 * F.col("node")).alias("id"), F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("next"), F.lit(1).alias("steps"),
        F.col("first_child").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    out = walked.select(
        (2 * F.col("node") + 1).alias("id"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next"), F.lit(1), F.lit(0), F.lit(0))
    return into.union(out)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``conv_id, turn, role, text`` rows, one row per node.

    ``conv_id`` (the smallest member), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children below it, itself included), ``saved_tokens`` (bytes of text that
    members beyond the first repeat, summed over the subtree),
    ``ends_sha256`` (digest of the comma-joined ids, in order, of the
    conversations that end there), and ``enter`` and ``leave``, the node's
    places in the tour: a node lies below another when its places do.

    ``conversations`` may list further ids, of conversations without turns.
    Turns go by number, null first, and equal numbers by a hash of what is
    said; repeated rows are repeated turns. A null speaker or text is empty.
    Rows without a ``conv_id`` are one conversation, which names a node only
    if it is alone there. Without conversations there are no rows.
    """
    said = prefixes(turns)
    ends = said.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by("p1", "depth").alias("p1"), F.max_by("p2", "depth").alias("p2"))
    if conversations is not None:
        others = conversations.select(F.col("conv_id").alias("_id")).distinct()
        silent = others.join(ends, F.col("_id").eqNullSafe(F.col("conv_id")), "left_anti")
        ends = ends.union(silent.select("_id", *[F.lit(0).cast("long")] * 3))
    ends, none = written(ends, "conversation-ends"), F.lit(0).cast("long")
    members = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    root = ends.agg(*members).where("n_convs > 0").select(*[none.alias(name) for name in NODE], "conv_id", "n_convs", none.alias("q1"), none.alias("q2"), none.alias("bytes"))
    found = said.groupBy(*NODE).agg(*members, *[F.max(name).alias(name) for name in ("q1", "q2", "bytes")])
    # A node's smallest member and depth tell it from all others and put it near its parent.
    nodes = written(dense_number(root.unionByName(found), [], ["conv_id", "depth"], "node"), "trie-nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(above, ["depth", "q1", "q2"], "left")
    children = placed.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("first_child"), F.count(F.lit(1)).alias("n_children"))
    placed = written(placed.join(children, "node", "left"), "trie-nodes")
    sums = sums_before(_tour(placed), ["steps", "leaves", "saved"])
    entering = F.col("id") % 2 == 0
    span = sums.groupBy(F.floor(F.col("id") / 2).alias("node")).agg(
        F.max(F.when(entering, F.col("steps"))).alias("enter"), F.max(F.when(~entering, F.col("steps"))).alias("leave"),
        *[F.sum(F.when(entering, -F.col(name)).otherwise(F.col(name))).alias(name) for name in ("leaves", "saved")])
    return placed.join(span, "node").join(end_digests(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "enter", "leave")

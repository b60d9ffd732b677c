"""Running sums along linked lists that are spread over the cluster.

The elements are contracted: those that meet their successor in a task become
one element with their weights summed up, until every list is a single
element; then the sums are handed back. Each round every element goes, by a
coin, to its own place or to its successor's, so at least a quarter of the
links disappear on average however the list runs, and nearly all do where
neighbours have close ids. Ids stay range-partitioned, so no task is crowded.
Each round is written to the shared work folder: a lost executor costs one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.session import written

# Elements that one task contracts in a round, in batches of Arrow's size.
TASK_ROWS = 100_000


def contract(ids: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join elements (rows) whose successor is among them.

    Returns, per element, the row of the first element of its run and the
    weights before it in the run; then, right at the rows of first elements,
    the successor of the run and its whole weights.
    """
    rows, order = np.arange(len(ids)), np.argsort(ids)
    place = order[np.minimum(np.searchsorted(ids, following, sorter=order), len(ids) - 1)]
    inside = ids[place] == following
    first = rows.copy()
    first[place[inside]] = rows[inside]
    before = np.where((first != rows)[:, None], weights[first], 0)
    while (further := first[first] != first).any():
        before[further] += before[first[further]]
        first = first[first]
    last = rows[~inside]
    after, whole = following.copy(), weights.copy()
    after[first[last]], whole[first[last]] = following[last], before[last] + weights[last]
    return first, before, after, whole


def sums_before(elements: DataFrame, weights: list[str]) -> DataFrame:
    """``id`` and, under the names of ``weights``, their sums over all earlier elements of its list.

    ``elements`` has ``id``, ``next`` (the successor's id, null at an end) and
    the weights, all whole numbers; ids are unique and not negative.
    """
    befores, wholes = [f"before_{w}" for w in weights], [f"whole_{w}" for w in weights]
    names = ["id", "first", "next", *befores, *wholes]

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, following = batch.column("id").to_numpy(), batch.column("next").to_numpy()
                first, before, after, whole = contract(ids, following, np.column_stack([batch.column(w).to_numpy() for w in weights]))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, ids[first], after, *before.T, *whole.T)], names=names)

    left = written(elements.select(
        "id", F.coalesce("next", F.lit(-1)).cast("long").alias("next"), *[F.col(w).cast("long") for w in weights]), "list")
    rounds, count = [], left.count()
    while True:
        stays = F.pmod(F.xxhash64(F.lit(len(rounds)), "id"), F.lit(2)) == 0
        place = F.when(stays | (F.col("next") < 0), F.col("id")).otherwise(F.col("next"))
        met = left.withColumn("_place", place).repartitionByRange("_place").sortWithinPartitions("_place")
        met = met.coalesce(-(-count // TASK_ROWS) or 1).drop("_place")
        rounds.append(written(met.mapInArrow(joined, ", ".join(f"{name} long" for name in names)), "list-round"))
        left = rounds[-1].where("id = first").select("id", "next", *[F.col(a).alias(b) for a, b in zip(wholes, weights)])
        linked, count = left.agg(F.count_if(F.col("next") >= 0), F.count(F.lit(1))).first()
        if not linked:
            break
    sums = rounds.pop().select("id", *[F.col(b).alias(w) for b, w in zip(befores, weights)])
    while rounds:
        firsts = sums.select(F.col("id").alias("first"), *weights)
        sums = written(rounds.pop().join(firsts, "first").select("id", *[(F.col(b) + F.col(w)).alias(w) for b, w in zip(befores, weights)]), "list-sums")
    return sums

"""Nearest neighbours by cosine, with a forest of hash prefixes.

Every tree hashes a vector to a string of bits, one per random hyperplane, and
keeps the strings in a sorted array. Vectors that share a prefix of a query's
string lie next to each other there, and the longer the prefix, the closer
they tend to be. A search starts at the longest prefixes and ascends in all
trees at once, one bit at a time, until enough rows share a prefix with the
query in some tree; their cosines are then computed exactly.

The index is dealt into shards by id, each with a forest of its own, and the
queries in blocks to every shard, so a task holds one of each. The best of all
shards are merged.

Null, empty and zero vectors and those with a null or non-finite component
take no part, as query or as candidate; vectors of another length are never
candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 64
BITS = 24
SHARD_ROWS = 8_192
BLOCK_QUERIES = 4_096
# Rows met on the way up, repeats counted, as a multiple of the shard's rows.
GATHERED = 1.0


class PrefixForest:
    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        planes = np.random.default_rng(1).standard_normal((trees, vectors.shape[1], bits))
        self.planes, self.bits = planes, bits
        codes = self.hashes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """Bit string of each vector in each tree, as an integer."""
        places = 1 << np.arange(self.bits)[::-1]
        return np.stack([(vectors @ plane > 0) @ places for plane in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Rows per query that share the longest prefixes with it, ``wanted`` or more over all trees."""
        codes, trees = self.hashes(queries), range(len(self.planes))
        low = np.zeros(codes.shape, np.int64)
        high, rising = low.copy(), np.arange(len(queries))
        for dropped in range(self.bits + 1):
            first = codes[:, rising] >> dropped << dropped
            low[:, rising] = [np.searchsorted(self.codes[t], first[t]) for t in trees]
            high[:, rising] = [np.searchsorted(self.codes[t], first[t] + (1 << dropped)) for t in trees]
            rising = rising[(high - low)[:, rising].sum(axis=0) < wanted]
            if not len(rising):
                break
        found = []
        for q in range(len(queries)):
            met = np.zeros(self.order.shape[1], bool)
            for t in trees:
                met[self.order[t, low[t, q]:high[t, q]]] = True
            found.append(np.flatnonzero(met))
        return found


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors get equal values."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors ** 2).sum(axis=1)) * np.sqrt((query ** 2).sum()))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(float)
    return values.reshape(table.num_rows, -1)


def nearest_rows(vectors: DataFrame, queries: Column, k: int, gathered: float = GATHERED) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row where ``queries`` holds.

    ``vectors`` has ``vec_id, embedding``. A row is no candidate of its own
    query; equal cosines go to the smaller id; with fewer than ``k``
    candidates all are returned.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists(vector, lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), F.size(vector).alias("size"), queries.alias("asks"))
    rows, asked = usable.agg(F.count(F.lit(1)), F.coalesce(F.count_if("asks"), F.lit(0))).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1
    part = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = usable.select("size", part(shards, 1).alias("shard"), every(blocks).alias("block"), "vec_id", "vector")
    asking = usable.where("asks").select("size", every(shards).alias("shard"), part(blocks, 2).alias("block"), "vec_id", "vector")

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if held.num_rows and wanted.num_rows:
            ids, matrix, asked_for = held["vec_id"].to_numpy(), _matrix(held), _matrix(wanted)
            met = PrefixForest(matrix).candidates(asked_for, max(k + 1, int(gathered * held.num_rows)))
            for query_id, query, rows_met in zip(wanted["vec_id"].to_pylist(), asked_for, met):
                rows_met = rows_met[ids[rows_met] != query_id]
                scores = cosines(matrix[rows_met], query)
                best = np.lexsort((ids[rows_met], -scores))[:k]
                found += [(query_id, int(ids[rows_met[i]]), float(scores[i])) for i in best]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    keys = ["size", "shard", "block"]
    found = index.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

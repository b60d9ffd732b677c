"""The best documents for each query text, by the words they share.

A document scores the sum, over the query's terms, of the term's weight
(rarer is heavier) times its saturated frequency in the document, long
documents counting less. All arithmetic is in integers, so scores are exact
and ties are real.

Queries and documents each form a tree. A node holds, per term, the largest
value of anything below it, so the product of two nodes bounds the score of
every pair below them. Where the bound is under the weakest kth score that
the queries of a node have found so far, the whole batch of pairs is left
out; no pair that could rank is. The first kth scores come from a small share
of the documents, so that tasks return few rows.

Queries are sent to the tasks in blocks of bounded size, each matched against
all documents. Texts are read once per block, to count the block's terms;
the search itself runs on those counts.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.operators.ranking import top_k
from cdclake.session import written

# ASCII letters in lower case; every other ASCII sign but the digits parts terms.
FOLD = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
# Queries and characters of query text in one block.
BLOCK_ITEMS, BLOCK_CHARS = 256, 100_000
# Children of a tree node; documents held at a time are FAN ** 3.
FAN = 16
LEVELS = 3
# One in so many documents gives the first kth scores.
FIRST_SHARE = 64
# Bounds are floating-point sums; this covers their rounding.
SLACK = 1 + 1e-9
# Stands for a null document id, which comes before all others.
NO_ID = np.iinfo(np.int64).min


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and all other characters beyond ASCII."""
    return text.translate(FOLD).split() if text else []


@dataclass(frozen=True)
class Block:
    """Queries searched together: their ids, and per query the columns of its terms with their counts."""
    ids: list[int]
    columns: dict[bytes, int]
    counts: list[Counter]


def query_blocks(items: DataFrame) -> Iterator[Block]:
    """The distinct ``item_id, text`` rows that have a term, in blocks."""
    block, size = Block([], {}, []), 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        terms = terms_of(text)
        if not terms:
            continue
        if block.ids and (len(block.ids) == BLOCK_ITEMS or size + len(text) > BLOCK_CHARS):
            yield block
            block, size = Block([], {}, []), 0
        block.ids.append(item_id)
        block.counts.append(Counter(block.columns.setdefault(term, len(block.columns)) for term in terms))
        size += len(text)
    if block.ids:
        yield block


def term_counts(docs: DataFrame, columns: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, columns, counts``: terms of each document in all, and those of a block of queries."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                own = Counter(map(columns.get, terms))
                own.pop(None, None)
                sizes.append(len(terms))
                found.append(own)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            flat = [np.fromiter((x for own in found for x in part(own)), np.int32) for part in (Counter.keys, Counter.values)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 *(pa.ListArray.from_arrays(ends, pa.array(values)) for values in flat)],
                names=["doc_id", "n", "columns", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n long, columns array<int>, counts array<int>")


def maxima(finest: np.ndarray) -> list[np.ndarray]:
    """A tree's levels from the root's children down: each row the largest values of ``FAN`` rows below."""
    levels = [finest]
    while len(levels) < LEVELS:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), FAN)))
    return levels


class Search:
    """The best ``k`` documents of each query among those shown to it."""

    def __init__(self, block: Block, weights: np.ndarray, docs: int, terms: int, k: int, weakest: np.ndarray):
        self.docs, self.terms, self.k, self.width = docs, terms, k, len(weights)
        heavy = [max(own, key=lambda column: own[column] * weights[column]) for own in block.counts]
        # Queries whose heaviest terms are equal are neighbours in the tree.
        self.order = sorted(range(len(heavy)), key=heavy.__getitem__)
        self.items = np.zeros((len(heavy), self.width), np.int64)
        for row, item in enumerate(self.order):
            for column, count in block.counts[item].items():
                self.items[row, column] = count * weights[column]
        self.weights, self.by_term = weights, np.ascontiguousarray(self.items.T)
        self.tree = maxima(self.items.astype(float))
        self.best: list[list[tuple[int, int]]] = [[] for _ in heavy]
        self.weakest = [np.zeros(0)] * LEVELS
        self._rank_from(np.maximum(weakest[self.order], 1))

    def _rank_from(self, weakest: np.ndarray) -> None:
        """Set each query's weakest score that still ranks, and the least below each node."""
        self.weakest[-1] = weakest
        for level in range(LEVELS - 2, -1, -1):
            below = self.weakest[level + 1]
            self.weakest[level] = np.minimum.reduceat(below, np.arange(0, len(below), FAN))

    def show(self, ids: np.ndarray, sizes: np.ndarray, starts: np.ndarray, columns: np.ndarray, counts: np.ndarray) -> None:
        """Search up to ``FAN ** 3`` documents, each with at least one of the block's terms."""
        lengths = np.diff(starts)
        length = np.repeat(75 + 25 * sizes * self.docs // self.terms, lengths)
        values = 1_000_000_000 * counts // (1000 * counts + 12 * length)
        weighed = values * self.weights[columns]
        heaviest = np.zeros(len(ids), np.int64)
        top = weighed == np.repeat(np.maximum.reduceat(weighed, starts[:-1]), lengths)
        heaviest[np.repeat(np.arange(len(ids)), lengths)[top]] = columns[top]
        order = np.argsort(heaviest, kind="stable")
        # Lay the documents' terms out in that order.
        ends = np.concatenate([[0], np.cumsum(lengths[order])])
        at = np.repeat(starts[:-1][order] - ends[:-1], lengths[order]) + np.arange(ends[-1])
        self.ids, self.ends, self.columns, self.values = ids[order], ends, columns[at], values[at]
        groups = np.zeros((-(-len(ids) // FAN), self.width))
        group = np.repeat(np.arange(len(ids)) // FAN, lengths[order])
        np.maximum.at(groups.reshape(-1), group * self.width + self.columns, self.values)
        self.groups = maxima(groups)
        self._descend(0, np.arange(len(self.groups[0])), np.arange(len(self.tree[0])))

    def _descend(self, level: int, doc_nodes: np.ndarray, item_nodes: np.ndarray) -> None:
        """Bound all pairs of two sets of nodes; go on below those that may rank."""
        bounds = SLACK * (self.groups[level][doc_nodes] @ self.tree[level][item_nodes].T)
        for node, row in zip(doc_nodes, bounds):
            live = item_nodes[row >= self.weakest[level][item_nodes]]
            if len(live) and level == LEVELS - 1:
                self._score(node, live)
            elif len(live):
                below = [(nodes[:, None] * FAN + np.arange(FAN)).reshape(-1) for nodes in (np.array([node]), live)]
                self._descend(level + 1, below[0][below[0] < len(self.groups[level + 1])], below[1][below[1] < len(self.tree[level + 1])])

    def _score(self, group: int, items: np.ndarray) -> None:
        """Exact scores of a group's documents; keep those that rank."""
        first, last = group * FAN, min(group * FAN + FAN, len(self.ids))
        start, end = self.ends[first], self.ends[last]
        products = self.by_term[self.columns[start:end]][:, items] * self.values[start:end, None]
        scores = np.add.reduceat(products, self.ends[first:last] - start)
        changed = False
        for doc, column in zip(*np.nonzero(scores >= self.weakest[-1][items])):
            best, entry = self.best[items[column]], (int(scores[doc, column]), -int(self.ids[first + doc]))
            if len(best) < self.k:
                heapq.heappush(best, entry)
            else:
                heapq.heappushpop(best, entry)
            changed |= len(best) == self.k
        if changed:
            self._rank_from(np.array([max(low, best[0][0]) if len(best) == self.k else low
                                      for low, best in zip(self.weakest[-1].tolist(), self.best)]))

    def found(self) -> pa.RecordBatch:
        rows = [(self.order[i], -doc, score) for i, best in enumerate(self.best) for score, doc in best]
        item, doc, score = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(doc, mask=doc == NO_ID), pa.array(score)], names=["item", "doc_id", "score"])


def _best(counted: DataFrame, k: int, *search: object) -> DataFrame:
    """``item, doc_id, score, rank``: the best ``k`` rows of ``counted`` per query."""

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(*search)
        for batch in batches:
            for at in range(0, batch.num_rows, FAN ** LEVELS):
                part = batch.slice(at, FAN ** LEVELS)
                columns, counts = part.column("columns"), part.column("counts")
                starts = columns.offsets.to_numpy().astype(np.int64)
                state.show(
                    part.column("doc_id").fill_null(NO_ID).to_numpy(), part.column("n").to_numpy(), starts - starts[0],
                    columns.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64))
        yield state.found()

    rows = counted.where(F.size("columns") > 0).mapInArrow(searched, "item long, doc_id long, score long")
    return top_k(rows, ["item"], [F.desc("score"), F.asc_nulls_first("doc_id")], k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every query, best first.

    Documents without a term of the query never rank, so a query may have
    fewer rows, or none. Equal scores go by document id, nulls first. Null
    texts have no terms. Repeated queries are ranked once, queries that share
    an id each; repeated documents each take a rank. Empty tables give no rows.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(items):
        counted = written(term_counts(docs, block.columns), "term-counts")
        total, terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(counted.select(F.explode("columns").alias("column")).groupBy("column").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holding.get(c, 0) + 1))) for c in range(len(block.columns))])
        search = [block, weights, total, terms, k]
        first = _best(counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0), k, *search, np.zeros(len(block.ids)))
        weakest = np.zeros(len(block.ids))
        for item, score in first.where(F.col("rank") == k).select("item", "score").collect():
            weakest[item] = score
        ids = spark.createDataFrame(list(enumerate(block.ids)), "item long, item_id long")
        found = found.union(_best(counted, k, *search, weakest).join(F.broadcast(ids), "item").select(
            "item_id", F.col("rank").cast("int"), "doc_id", "score"))
    return found

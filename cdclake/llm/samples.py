"""Bounded samples and top lists whose cost does not grow with the number of partitions.

A plain ``orderBy(...).limit(n)`` moves up to ``n`` rows of every partition to
one place. Here a cheap count first tells where to cut, so little more than
the rows wanted is moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64


def sample_documents(docs: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of ``docs``, those whose ``doc_id`` has the smallest hashes."""
    place = F.xxhash64("doc_id")
    share = min(1.0, 2 * size / max(docs.count(), 1))
    near = docs.where(place <= min(int((share - 0.5) * 2.0 ** 64), 2 ** 63 - 1))
    return near.orderBy(place, "text").limit(size)


def most_counted(counts: DataFrame, size: int) -> list[tuple[str, int]]:
    """At most ``size`` of the ``word, count`` rows, largest counts first, then by word.

    Where not all words of one count fit, their hashes decide which do.
    """
    tie = F.xxhash64("word") / F.lit(2.0 ** 64) + F.lit(0.5)
    ranked = counts.withColumn("_step", F.floor(F.log2(F.col("count") + tie) * STEPS))
    taken, lowest = 0, None
    for step, words in ranked.groupBy("_step").count().orderBy(F.desc("_step")).collect():
        taken += words
        if taken > size:
            break
        lowest = step
    if lowest is None:
        return []
    top = ranked.where(F.col("_step") >= lowest).select("word", "count").collect()
    return sorted(((row["word"], row["count"]) for row in top), key=lambda pair: (-pair[1], pair[0]))

"""Mixing sources to target weights.

Each source gets a target in words. Its documents are put in a random order
fixed by a hash of their ids, and the source is read in that order, again
from the start when it runs out, until the target is met to the word.

The order is cut into buckets of equal hash range, as many as the square root
of the source's documents, so the running word count needs only a sum per
bucket and a running sum inside each: no task ever holds a whole source. All
steps are DataFrame operations, and texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, docs, target`` from ``source, size`` rows.

    Sources by name, null last, take the weights in turn and share
    ``total_share`` times all words. A target stops at ``max_epochs`` times
    its source; what is over goes to the others by weight, until none is
    above. In the order of size per weight the full sources come first, so
    running sums tell where they end.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int")).cast("double")
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    return (
        totals.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(min(total_share, max_epochs))))
        .withColumn("_level", level)
        .withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("_weight"))
        .withColumn("_share", F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything))
        .select("source", "source_size", "docs",
                F.when(F.col("_full"), F.col("_cap")).otherwise(F.col("_share") * F.col("_weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """How often the mix reads each document.

    Columns ``doc_id, source, size, source_size, target, taken, copies``:
    ``taken`` counts the words read, repeats included, and adds up to the
    source's target, rounded to a word; ``copies`` is the same in whole
    documents, the last one rounded. Null texts have size 0 and are taken by
    their place in the order. A null source is a source like any other. Rows
    that share an id stand next to each other. An empty table gives no rows.
    """
    sizes = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_key"),
    ).checkpoint()
    targets = source_targets(sizes, weights, total_share, max_epochs).withColumnRenamed("source", "_source").checkpoint()
    buckets = F.ceil(F.sqrt("docs"))
    unit = F.col("_key") / F.lit(2.0 ** 64) + F.lit(0.5)
    placed = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_bucket", F.least(F.floor(unit * buckets), buckets - 1)).drop("_source", "docs")
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum")).select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("source", "_bucket").orderBy("_key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    ordered = placed.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        bases, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
    start, budget = F.col("_base") + F.col("_inside"), F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(1)
    rest = budget - epochs * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return ordered.select(
        "doc_id", "source", "size", "source_size", "target",
        (epochs * F.col("size") + last).cast("long").alias("taken"),
        (epochs + F.when(2 * start + F.col("size") < 2 * rest, 1).otherwise(0)).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: every document as often as it is read, columns unchanged.

    Documents are kept whole, so each source meets its target to within half
    a document. Rows that share an id are each read as often as their id.
    """
    copies = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_doc"))
    repeated = rows.join(copies.where("_copies > 0"), F.col("_doc").eqNullSafe(F.col("_id")))
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")

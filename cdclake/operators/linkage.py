"""Record linkage: connected groups of records.

Components are found by randomised contraction: in every round each node
points to the neighbour (or itself) that comes first in an order drawn anew
for that round, and the edges move to the nodes pointed to. A constant share
of the nodes disappears per round whatever the graph's shape, so a chain of a
thousand links or a hub with millions of them both settle in a few rounds,
and the rounds end when no edge is left. Picking the first neighbour is an
aggregation that combines map-side; the joins have plain shuffles on both
sides, which adaptive execution splits where a hub makes them uneven. Each
round is written to the shared work folder and read back, so a lost executor
costs one round and query plans stay short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.session import written

# Links per task. The later rounds have few links left and then take few tasks; coalescing never adds any.
TASK_LINKS = 10_000


def _drawn(column: str, draw: int) -> Column:
    """The node behind its place in the order of one draw."""
    return F.struct(F.xxhash64(F.lit(draw), column).alias("place"), F.col(column).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is one node of the component, the same for all its nodes.
    Loops and repeated edges are harmless, edges with a null end are ignored,
    and no edges give no rows.
    """
    edges = written(edges.select("a", "b").where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while count := edges.count():
        tasks = -(-count // TASK_LINKS)
        both = edges.union(edges.select("b", "a"))
        step = written(
            both.groupBy("a").agg(F.min(_drawn("b", len(steps))).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", _drawn("a", len(steps)))["node"].alias("to"))
            .coalesce(tasks),
            "steps",
        )
        steps.append(step)
        edges = written(
            edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct().coalesce(tasks),
            "links",
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().withColumnRenamed("to", "component")
    while steps:
        later = found.select(F.col("node").alias("to"), "component")
        found = steps.pop().join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
        found = written(found, "groups")
    return found


def connected_groups(links: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """``node, group_id, group_size`` for every node linked to at least one token.

    ``links`` holds one row per (node, token) pair; nodes are integers, and
    nodes that share a token, directly or through others, form a group named
    after its smallest node.
    """
    record = F.concat(F.lit("r"), F.col(node).cast("string"))
    edges = links.select(record.alias("a"), F.concat(F.lit("t"), F.col(token).cast("string")).alias("b"))
    members = connected_components(edges).where("node like 'r%'").select(
        F.expr("substr(node, 2)").cast(links.schema[node].dataType).alias("node"), "component")
    groups = members.groupBy("component").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, "component").select("node", "group_id", "group_size")

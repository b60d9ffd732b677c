"""Labels shown to people: operation names and table names of topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of change operations, as a topic viewer prints them.
OP_LABELS = {"r": "READ (snapshot)", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}
MISSING_OP_LABEL = "?"


def op_label(op) -> Column:
    """Readable operation name; unknown codes pass through, a missing one is ``?``."""
    op = F.col(op) if isinstance(op, str) else op
    expr = None
    for code, label in OP_LABELS.items():
        expr = (F.when(op == code, label) if expr is None else expr.when(op == code, label))
    return F.coalesce(expr.otherwise(op), F.lit(MISSING_OP_LABEL))


def topic_table(topic) -> Column:
    """The table a topic carries: the text after its last dot."""
    topic = F.col(topic) if isinstance(topic, str) else topic
    return F.substring_index(topic, ".", -1)

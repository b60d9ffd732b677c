"""Dialogues as training text, once from each participant's side.

For every participant the dialogue is rendered with that speaker as the
assistant and all others as users called by name; system messages stay what
they are. ``learn`` marks the characters to train on: what the assistant of
that rendering says, with its end mark. Whatever looks like a control mark
in a message or a name is taken apart by a space, so no message can pass for
the start or end of a turn.

All steps are DataFrame operations. A dialogue is one text, unless
``part_turns`` cuts dialogues too long for one row into parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unnamed"
START, END = "<|im_start|>", "<|im_end|>\n"


def plain_text(said: Column) -> Column:
    """A message without control marks: each ``<|`` becomes ``< |``."""
    return F.replace(said, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """``conv_id, perspective, part, n_turns, text, learn`` from ``conv_id, turn, role, text`` rows.

    With ``part_turns`` a text ends after so many turn numbers and the dialogue
    goes on in the next ``part``; otherwise there is only part 0.
    ``learn`` is a list of ``start, end`` character positions in ``text``.
    Turns go by number, then speaker and text; null numbers come first.
    A null speaker is called ``unnamed``, a null text is empty, and a null
    ``conv_id`` is a conversation of its own. Repeated rows are repeated
    turns. Conversations of system messages alone have no participant and no
    rows, like an empty table.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)) if part_turns else F.lit(0)
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("speaker"),
        plain_text(F.coalesce("text", F.lit(""))).alias("said"), part.cast("long").alias("part"))
    sides = said.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    name = F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), F.regexp_replace(plain_text(F.col("speaker")), r"[\r\n]+", " ")))
    rendered = said.join(sides, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "perspective", "part", "turn", "speaker", "said", own.alias("own"),
        F.concat(F.lit(START), name, F.lit("\n")).alias("_head"), F.concat("said", F.lit(END)).alias("_body"))
    order = Window.partitionBy("conv_id", "perspective", "part").orderBy("turn", "speaker", "said")
    upto = F.sum(F.length("_head") + F.length("_body")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = rendered.select(
        "conv_id", "perspective", "part", "own", F.row_number().over(order).alias("_nth"), upto.alias("_end"),
        F.length("_body").alias("_length"), F.concat("_head", "_body").alias("_text"))
    rows = F.sort_array(F.collect_list(F.struct("_nth", "_text", "own", "_end", "_length")))
    spans = F.transform(F.filter("_rows", lambda r: r["own"]), lambda r: F.struct(
        (r["_end"] - r["_length"]).alias("start"), r["_end"].alias("end")))
    return placed.groupBy("conv_id", "perspective", "part").agg(rows.alias("_rows")).select(
        "conv_id", "perspective", "part", F.size("_rows").alias("n_turns"),
        F.array_join(F.transform("_rows", lambda r: r["_text"]), "").alias("text"), spans.alias("learn"))

"""An extract of visits and lab results that names nobody.

Patients appear under pseudonyms, times as days since their first record, and
free text stays out. Gender and decade of birth are given only where enough
patients share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.plans.common import APPOINTMENTS, LAB_RESULTS, PATIENTS, current
from cdclake.session import written

SECRET = "study-1:"
LEAST_GROUP = 10
TRAITS = ("gender", "birth_decade")
FACTS = {
    "appointment": (APPOINTMENTS, "scheduled_at", ("department", "status")),
    "lab_result": (LAB_RESULTS, "recorded_at", ("test_name", "result_value", "unit", "is_abnormal")),
}


def hide_rare(subjects: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """``subjects`` without the traits that fewer than ``least`` of them share.

    Both traits of a rare combination become null. If fewer than ``least``
    subjects then have none, they are left out.
    """
    groups = subjects.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("size"))
    untold = (F.col("size") < least) | (F.col("gender").isNull() & F.col("birth_decade").isNull())
    groups = written(groups.select(*[F.col(name).alias(f"_{name}") for name in TRAITS], "size", untold.alias("untold")), "trait-groups")
    without = groups.where("untold").agg(F.sum("size")).first()[0] or 0
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in TRAITS]
    marked = subjects.join(groups if without >= least else groups.where("not untold"), same)
    shown = {name: F.when(~F.col("untold"), F.col(name)) for name in TRAITS}
    return marked.withColumns(shown).select(*subjects.columns)


def research_extract(spark: SparkSession, data_dir: str, secret: str = SECRET) -> DataFrame:
    """Write and return every visit and lab result of the current patients without identities."""
    kinds = {name: spec.logical_types[name] for spec, _, facts in FACTS.values() for name in facts}
    records = None
    for kind, (spec, time, facts) in FACTS.items():
        values = [F.col(name) if name in facts else F.lit(None).cast(kinds[name]).alias(name) for name in kinds]
        rows = current(spark, data_dir, spec).where("patient_id is not null").select(
            "patient_id", F.lit(kind).alias("kind"), F.col(time).cast("date").alias("on"), *values)
        records = rows if records is None else records.unionByName(rows)
    records = written(records, "records")
    decade = (F.floor(F.year("date_of_birth") / 10) * 10).cast("int")
    patients = current(spark, data_dir, PATIENTS).select("patient_id", "gender", decade.alias("birth_decade"))
    first = records.groupBy("patient_id").agg(F.min("on").alias("start"))
    subjects = hide_rare(written(patients.join(first, "patient_id"), "subjects"))
    pseudonym = F.sha2(F.concat(F.lit(secret), F.col("patient_id").cast("string")), 256)
    extract = records.join(subjects, "patient_id").select(
        pseudonym.alias("subject"), *TRAITS, "kind", F.date_diff("on", "start").alias("day"), *kinds)
    return written(extract, "research")

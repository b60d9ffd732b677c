"""Column helpers and keyed updates on small hand-made rows."""

from datetime import datetime

from pyspark.sql import functions as F

from cdclake.functions import labels, text, wire
from cdclake.operators.keyed_updates import rows_updated, update_by_keys


def test_wire_round_trips(spark):
    df = spark.createDataFrame([(-622, 1738869180000000)], "d int, us long")
    row = df.select(
        wire.days_to_date("d").alias("date"), wire.micros_to_timestamp("us").alias("ts"),
        wire.date_to_days(wire.days_to_date("d")).alias("d2"), wire.timestamp_to_micros(wire.micros_to_timestamp("us")).alias("us2"),
    ).collect()[0]
    assert str(row.date) == "1968-04-19" and row.ts == datetime(2025, 2, 6, 19, 13)
    assert (row.d2, row.us2) == (-622, 1738869180000000)


def test_time_shift_and_format(spark):
    df = spark.createDataFrame([("2025-03-09 01:30:00",)], "t string")
    row = df.select(wire.format_time(wire.shift_time(wire.parse_time("t"), days=1, hours=2, minutes=45)).alias("s"),
                    wire.parse_time(F.lit("31/12/2025")).alias("bad")).collect()[0]
    assert row.s == "2025-03-10 04:15:00" and row.bad is None


def test_labels(spark):
    df = spark.createDataFrame([("r",), ("c",), ("u",), ("d",), ("t",), (None,)], "op string")
    assert [r[0] for r in df.select(labels.op_label("op")).collect()] == [
        "READ (snapshot)", "CREATE", "UPDATE", "DELETE", "t", "?"]
    assert spark.range(1).select(labels.topic_table(F.lit("clinic.public.lab_results"))).first()[0] == "lab_results"


def test_strict_parsers(spark):
    # Made-up field texts for the test.
    df = spark.createDataFrame([(" 12 ", "12.0", "2024-02-30", "2024-02-29 23:59:59", "True", "<0.5", "")],
                               "a string, b string, c string, d string, e string, f string, g string")
    row = df.select(
        text.parse_id(text.clean("a")), text.parse_id(text.clean("b")), text.parse_date(text.clean("c")),
        text.parse_timestamp(text.clean("d")), text.parse_bool(text.clean("e")), text.parse_number(text.clean("f")),
        text.clean("g"), text.parse_number(text.clean("b")),
    ).collect()[0]
    assert tuple(row) == (12, None, None, datetime(2024, 2, 29, 23, 59, 59), True, None, None, 12.0)


def test_text_compose_and_rounding(spark):
    df = spark.createDataFrame([("Åsa", "Berg", 2.675)], "f string, l string, v double")
    row = df.select(text.full_name("f", "l"), text.titled_name("Dr.", "l"), text.email_address("f", "l", "example.org"),
                    text.round_value("v")).collect()[0]
    assert tuple(row) == ("Åsa Berg", "Dr. Berg", "åsa.berg@example.org", 2.68)


def test_update_by_keys(spark):
    table = spark.createDataFrame([(1, True), (2, True), (3, False)], "patient_id long, is_active boolean")
    keys = spark.createDataFrame([(1,), (1,), (3,), (9,)], "patient_id long")
    updated = update_by_keys(table, keys, "patient_id", "is_active", ~F.col("is_active"))
    assert sorted(tuple(r) for r in updated.collect()) == [(1, False, True), (2, True, False), (3, True, True)]
    assert rows_updated(updated).first()[0] == 2

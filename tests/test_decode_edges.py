"""Envelope decoding on hand-made edge cases, and plan properties."""

import pytest
from pyspark.sql import functions as F

from cdclake.operators.envelope import bronze, decode_envelope
from cdclake.sources.change_log import CHANGE_LOG_SCHEMA
from cdclake.spec import LAB_RESULTS, PATIENTS, age_years

TOPIC = "clinic.public.patients"

# Made-up message values for the test, one per edge case, with the bronze
# row (op, patient_id, first_name, date_of_birth) each should give, or None.
CASES = [
    (b'{"op":"c","after":{"patient_id":1,"first_name":"A","date_of_birth":-622}}', ("c", 1, "A", -622)),
    (b'{"op":"d","before":{"patient_id":1},"after":null}', None),
    (None, None),
    (b'{oops', None),
    (b'{"op":"u","after":{"patient_id":"x","first_name":"B"}}', ("u", None, "B", None)),
    (b'{"op":"c","after":{"patient_id":99999999999999999999999}}', ("c", None, None, None)),
    (b'{"op":"c","after":{"date_of_birth":3000000000}}', ("c", None, None, None)),
    (b'{"op":"u","after":{}}', ("u", None, None, None)),
    (b'{"op":null,"after":{"patient_id":3,"z":1}}', (None, 3, None, None)),
    (b'{"after":{"patient_id":4}}', (None, 4, None, None)),
    (b'{"op":"c","after":5}', None),
    (b'{"schema":{},"payload":{"op":"c","after":{"patient_id":1}}}', None),
    (b'[{"op":"c","after":{"patient_id":1}}]', None),
    (b'\xff{"op":"c","after":{"patient_id":1}}', None),
    (b'{"op":"c","after":{"patient_id":7,"first_name":"\xc3\x85sa"}}', ("c", 7, "Åsa", None)),
    (b'{"op":"c","after":"{\\"patient_id\\":8}"}', None),
    (b'{"op":"c","after":{"patient_id":9}} garbage', None),
    (b'{"op":"c","after":{"patient_id":9}}{"op":"d"}', None),
    (b'{"op":"c","after":{"patient_id":9}},{"op":"d"}', None),
    (b'{"op":"c","after":{"patient_id":10,"first_name":12,"date_of_birth":5}}', ("c", 10, None, 5)),
    (b'{"op":"c","before":"{x","after":{"patient_id":11,"first_name":"{y"}}', ("c", 11, "{y", None)),
    (b"{'op':'c','after':{'patient_id':12}}", None),
    (b'{"op":"c","after":{"patient_id":13},"ts_ms":NaN}', None),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(b'{"patient_id":1}', v, TOPIC, 0, i, None, 0) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)


def test_bronze_edge_cases(messages):
    got = sorted((tuple(r) for r in bronze(messages, PATIENTS).select("op", "patient_id", "first_name", "date_of_birth").collect()),
                 key=repr)
    expected = sorted((e for _, e in CASES if e is not None), key=repr)
    assert got == expected


def test_object_flag(messages):
    flags = [r.is_object for r in decode_envelope(messages.orderBy("offset")).collect()]
    assert flags == [True, True, False, False, True, True, True, True, True, True, True, True, False, False, True, True, False, False, False, True, True, False, False]


def test_text_is_no_number(spark):
    # Made-up lab row for the test: "NaN" as a JSON string.
    value = b'{"op":"c","after":{"result_id":1,"result_value":"NaN","reference_min":4.0,"unit":"mg"}}'
    df = spark.createDataFrame([(b'{"result_id":1}', value, "clinic.public.lab_results", 0, 0, None, 0)], CHANGE_LOG_SCHEMA)
    assert [(r.result_value, r.reference_min, r.unit) for r in bronze(df, LAB_RESULTS).collect()] == [(None, 4.0, "mg")]


def test_age_uses_365_day_years(spark):
    df = spark.createDataFrame([(20605 - 6570,), (20605 - 6569,), (None,)], "dob int")
    assert [r[0] for r in df.select(age_years(F.col("dob"))).collect()] == [18, 17, None]


def test_lab_values_on_bounds_are_normal(spark):
    # Made-up lab row for the test: value exactly on the upper bound, flagged true.
    value = b'{"op":"c","after":{"result_id":1,"result_value":5.6,"reference_min":4.0,"reference_max":5.6,"is_abnormal":true}}'
    df = spark.createDataFrame([(b'{"result_id":1}', value, "clinic.public.lab_results", 0, 0, None, 0)], CHANGE_LOG_SCHEMA)
    silver = LAB_RESULTS.silver_rule(bronze(df, LAB_RESULTS)).collect()
    assert len(silver) == 1 and silver[0].result_value == 5.6


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_plan_has_no_shuffle_and_no_python(messages):
    plan = _plan(bronze(messages, PATIENTS))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bronze_plan_parses_each_message_once(messages):
    plan = _plan(bronze(messages, PATIENTS).filter("op = 'c'"))
    assert plan.count("from_json(ArrayType(StructType(StructField(op") == 1


def test_scan_prunes_columns_and_pushes_topic(spark, sf001):
    from cdclake.plans.common import change_log

    plan = change_log(spark, sf001).filter(F.col("topic") == TOPIC).select("value")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,clinic.public.patients)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan

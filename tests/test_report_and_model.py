"""The consistency report and the no-show model."""

from pyspark.sql import functions as F

from cdclake.plans import no_show, report


def test_report_rows_and_verdict(spark, odd, workdir):
    rows = report.consistency_report(spark, odd, work=workdir).collect()
    body, last = rows[:-1], rows[-1]
    assert (last.group, last.check, last.subject) == ("summary", "overall", "all")
    assert last.observed == sum(r.passed for r in body) and last.expected == len(body)
    assert last.passed == all(r.passed for r in body)
    assert {r.check for r in body} == {"exists", "pk_not_null", "pk_unique", "has_messages", "envelopes", "silver_rows", "fk_orphans"}


def test_report_group_selection_and_failure_rows(spark, odd, workdir, monkeypatch):
    def broken(*_args, **_kwargs):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(report.topic_checks, "check_envelopes", broken)
    rows = report.consistency_report(spark, odd, groups=["topics"], work=workdir).collect()
    failed = [r for r in rows if r.check == "envelopes"]
    assert len(failed) == 3 and all(r.observed is None and not r.passed for r in failed)
    assert not rows[-1].passed


def test_report_exit_status(spark, odd, monkeypatch):
    monkeypatch.setattr(report, "consistency_report", lambda *a, **k: spark.createDataFrame(
        [("summary", "overall", "all", 0, 1, False)],
        "group string, check string, subject string, observed bigint, expected bigint, passed boolean"))
    assert report.main([odd]) == 1


def test_no_show_model_scores_future_appointments(spark, sf001):
    scored = no_show.no_show_model(spark, sf001).collect()
    assert scored and all(0.0 <= r.no_show_probability <= 1.0 for r in scored)
    assert all(str(r.scheduled_at) >= "2026-06-01" for r in scored)


def test_no_show_model_held_out_calibration(spark, sf001):
    features = no_show.appointment_features(spark, sf001).filter(F.col("label").isNotNull())
    train, test = features.randomSplit([0.8, 0.2], seed=7)
    model = no_show.fit(train)
    scored = no_show.score(model, test).agg(F.avg("no_show_probability").alias("p"), F.avg("label").alias("y")).collect()[0]
    assert abs(scored.p - scored.y) < 0.05

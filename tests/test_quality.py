"""Expectations that fail: missing columns, nulls and repeated values."""

from quillguard.operators.quality import SILVER_SUITE, failed_expectations, validation_report


def test_each_kind_of_expectation_can_fail(spark):
    # Made-up silver rows with a null text, a text that occurs three times, and two missing columns.
    rows = [("a", 0.1), ("a", 0.2), ("a", 0.3), ("b", 0.1), (None, 0.1), (None, 0.2)]
    columns = {c: 0.0 for c in ("severe_toxicity", "obscene", "sexual_explicit", "identity_attack")}
    frame = spark.createDataFrame([(*r, *columns.values()) for r in rows], ["comment_text", "toxicity", *columns])
    report = validation_report(frame)
    got = {(r.expectation, r.column_name): (r.element_count, r.unexpected_count, r.success) for r in report.collect()}
    assert got["unique", "comment_text"] == (6, 3, False) and got["not_null", "comment_text"] == (6, 2, False)
    assert got["column_exists", "insult"] == (6, None, False) and got["column_exists", "obscene"] == (6, None, True)
    assert sorted(failed_expectations(report)) == [("column_exists", "insult"), ("column_exists", "threat"),
                                                   ("not_null", "comment_text"), ("unique", "comment_text")]


def test_a_missing_text_column_fails_every_expectation_on_it(spark):
    report = validation_report(spark.createDataFrame([(1,)], "other int"))
    assert len(failed_expectations(report)) == len(SILVER_SUITE) == report.count()

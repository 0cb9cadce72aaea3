import datetime as dt

from pyspark.sql import functions as F

from quillguard.functions.keys import row_key


def test_rows_a_microsecond_apart_have_different_keys(spark):
    at = dt.datetime(2026, 3, 1, 12, 0, 0, 1)
    rows = spark.createDataFrame([("m", at), ("m", at + dt.timedelta(microseconds=1))], "message string, at timestamp")
    assert rows.select(F.countDistinct(row_key("message", "at"))).first()[0] == 2

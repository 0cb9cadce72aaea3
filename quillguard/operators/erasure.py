"""Removing what chosen users wrote from logs, from the event topic and from the online feature store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillguard.operators.serving import online_features
from quillguard.sources import events as ev
from quillguard.streaming.store import FeatureStore, latest_changes

REPORT_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, rewritten_count bigint"


def _plain(user: Column) -> Column:
    return F.lower(F.regexp_replace(user, r"(?U)^\s+|\s+$", ""))


def written_by(user: str | Column, users: Iterable[str]) -> Column:
    """Whether a user id is one of ``users``, whatever its case and surrounding white space; false for null."""
    col = F.col(user) if isinstance(user, str) else user
    return F.coalesce(F.array_contains(F.array(*[_plain(F.lit(u)) for u in users]).cast("array<string>"), _plain(col)), F.lit(False))


def erase_users(topic: DataFrame, logs: dict[str, DataFrame], users: Iterable[str], folder: str, time_zone: str = "UTC",
                topic_name: str = "comment_events") -> DataFrame:
    """Write the topic, the ``logs`` and a feature store without the users' rows below ``folder``; returns a report.

    A payload that is not one JSON object may hold anyone's text, so it goes as
    well. The new store is what the online job makes of the remaining events, so a
    key that others use too falls back to its newest remaining event. Nothing is
    removed from the tables given: replace them by the new ones, and drop the old.
    """
    spark, users = topic.sparkSession, list(users)
    report = []
    for name, log in logs.items():
        gone = written_by("user_id", users)
        log.filter(~gone).write.parquet(f"{folder}/{name}")
        found = log.agg(F.count(F.lit(1)).alias("n"), F.count_if(~gone).alias("left")).first()
        report.append((name, found.n, found.left, 0))

    parsed = ev.parse_events(topic, time_zone=time_zone)
    gone = written_by("user_id", users) | F.coalesce(F.col("reason") == "malformed_json", F.lit(False))
    parsed.filter(~gone).select(*topic.columns).write.parquet(f"{folder}/{topic_name}")
    remaining = spark.read.schema(topic.schema).parquet(f"{folder}/{topic_name}")
    report.append((topic_name, topic.count(), remaining.count(), 0))

    FeatureStore(f"{folder}/feature_store").append(
        latest_changes(online_features(ev.decode_events(remaining, time_zone), ["arrival_ts"])), "erasure")
    keys = (parsed.filter("reason IS NULL").select(F.col("id"), "seq", gone.alias("gone")).groupBy("id")
            .agg(F.max("seq").alias("newest"), F.max(F.when(~F.col("gone"), F.col("seq"))).alias("newest_left")))
    store = keys.agg(F.count(F.lit(1)).alias("n"), F.count("newest_left").alias("left"),
                     F.count_if(F.col("newest_left") < F.col("newest")).alias("rewritten")).first()
    report.append(("feature_store", store.n, store.left, store.rewritten))
    return spark.createDataFrame(report, REPORT_SCHEMA)

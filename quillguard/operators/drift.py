"""How far groups of rows have moved from a baseline, without bins or pairing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillguard.operators.prefix import running_totals
from quillguard.session import cut_lineage


def long_features(rows: DataFrame, features: list[str], *keep: str) -> DataFrame:
    """One row per row and feature: its name and value as a double."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return rows.select(*keep, F.explode(cells).alias("_f")).select(*keep, "_f.feature", "_f.value")


def distribution_distance(baseline: DataFrame, live: DataFrame, group: str) -> DataFrame:
    """The exact two-sample Kolmogorov-Smirnov distance of every group and feature from the baseline.

    Both sides have ``feature`` and ``value``. Rows are first counted per value.
    Between two values of a group its own share stands still and the
    baseline's only rises, so the greatest distance lies at one of the group's
    values or just below one; the baseline's share is looked up at those only.
    Null without a baseline.
    """
    live = cut_lineage(live.groupBy("feature", group, "value").agg(F.count(F.lit(1)).alias("n")))
    values = (baseline.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
              .unionByName(live.select("feature", "value").distinct().withColumn("n", F.lit(0).cast("bigint")))
              .groupBy("feature", "value").agg(F.sum("n").alias("n")))
    shares = running_totals(values, F.col("value"), [F.col("value")], {"base": F.col("n")}, partition=["feature"])
    shares = cut_lineage(shares.select("feature", "value", F.col("cum_base").alias("upto"), (F.col("cum_base") - F.col("n")).alias("below")))
    baseline_size = shares.groupBy("feature").agg(F.max("upto").alias("all"))
    # One row per group and feature.
    sizes = live.groupBy("feature", group).agg(F.sum("n").alias("size")).join(baseline_size, "feature")
    own = running_totals(live, F.col("value"), [F.col("value")], {"own": F.col("n")}, partition=["feature", group])

    def apart(mine, base):
        return F.abs(mine / F.col("size") - F.try_divide(base, F.col("all")))

    return (own.join(shares, ["feature", "value"]).join(sizes, ["feature", group])
            .groupBy(group, "feature").agg(F.max("size").alias("row_count"), F.max(F.greatest(
                apart(F.col("cum_own"), F.col("upto")), apart(F.col("cum_own") - F.col("n"), F.col("below")))).alias("distance")))

"""Running totals over a global order, without a single-partition window.

A window ordered over the whole table runs in one task. Here the order is
cut into ranges of about equal size, each range is totalled (a table with
one row per range, so its size is bounded by the range count, not the data),
those totals are turned into offsets and broadcast, and the running values
are finished by windows inside each range, in parallel.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 8192


def range_count(rows: int, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> int:
    return max(1, min(MAX_RANGES, math.ceil(rows / rows_per_range)))


def assign_ranges(df: DataFrame, value: Column, ranges: int, name: str = "_range") -> DataFrame:
    """Add a range number that never decreases as ``value`` grows.

    Cut points are approximate quantiles of ``value``; a range holds about
    ``1 / ranges`` of the rows, whatever the distribution.
    """
    tmp = "_range_value"
    with_value = df.withColumn(tmp, value.cast("double"))
    if ranges <= 1:
        return with_value.withColumn(name, F.lit(0.0)).drop(tmp)
    probs = [i / ranges for i in range(1, ranges)]
    row = with_value.agg(F.percentile_approx(tmp, probs, 10 * ranges).alias("q")).first()
    cuts = sorted({float(q) for q in (row.q or []) if q is not None and not math.isnan(q)})
    splits = [-math.inf, *cuts, math.inf] if cuts else [-math.inf, math.inf]
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=name, handleInvalid="keep").transform(with_value)
    return out.drop(tmp)


def running_totals(df: DataFrame, range_value: Column, order: list[Column],
                   sums: dict[str, Column] | None = None,
                   maxes: dict[str, Column] | None = None,
                   partition: list[str] | None = None,
                   rows: int | None = None,
                   rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add ``cum_<name>`` (inclusive running sum) and ``prior_max_<name>``
    (running maximum of the rows strictly before) along ``order``.

    ``range_value`` must never decrease along ``order``; rows that tie in
    ``order`` must be distinct rows of a total order for the result to be
    deterministic. ``partition`` restarts the totals per group, as a window
    partition would, but a large group still spreads over many tasks.
    """
    sums = sums or {}
    maxes = maxes or {}
    partition = partition or []
    # Read up to three times (count, cut points, totals): keep it.
    df = df.persist()
    n = rows if rows is not None else df.count()
    # At least one range per core, so that the windows and everything
    # downstream of them keep the cluster's parallelism on small inputs.
    ranges = max(range_count(n, rows_per_range), min(df.sparkSession.sparkContext.defaultParallelism, MAX_RANGES))
    ranged = assign_ranges(df, range_value, ranges if n > 1 else 1)
    for k, c in sums.items():
        ranged = ranged.withColumn(f"_s_{k}", c)
    for k, c in maxes.items():
        ranged = ranged.withColumn(f"_m_{k}", c)

    keys = [*partition, "_range"]
    aggs = [F.sum(f"_s_{k}").alias(f"_rs_{k}") for k in sums] + \
           [F.max(f"_m_{k}").alias(f"_rm_{k}") for k in maxes]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rc")]
    per_range = ranged.groupBy(*keys).agg(*aggs)
    before = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *keys,
        *[F.coalesce(F.sum(f"_rs_{k}").over(before), F.lit(0)).alias(f"_os_{k}") for k in sums],
        *[F.max(f"_rm_{k}").over(before).alias(f"_om_{k}") for k in maxes],
    )
    # One row per range: bounded by the range count, safe to broadcast. With groups
    # there may be many more, so Spark chooses by their size.
    joined = ranged.join(offsets if partition else F.broadcast(offsets), keys, "left")

    inside = Window.partitionBy(*keys).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = inside.rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for k in sums:
        out = out.withColumn(f"cum_{k}", F.col(f"_os_{k}") + F.sum(f"_s_{k}").over(upto))
    for k in maxes:
        out = out.withColumn(f"prior_max_{k}", F.greatest(F.col(f"_om_{k}"), F.max(f"_m_{k}").over(prior)))
    drop = ["_range", *[f"_s_{k}" for k in sums], *[f"_m_{k}" for k in maxes],
            *[f"_os_{k}" for k in sums], *[f"_om_{k}" for k in maxes]]
    return out.drop(*drop)

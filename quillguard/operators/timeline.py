"""The latest earlier value per key, when one key may hold a large share of all rows.

A window over a whole key runs in one task. Here a key's rows are cut into
spans of time. Each span is searched by itself, and only the latest value of
each span is carried on to later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPAN_S = 3600


def with_latest_before(rows: DataFrame, keys: list[str], time: str, value: Column, into: str, first: Column | None = None,
                       span_s: int = DEFAULT_SPAN_S) -> DataFrame:
    """Add the greatest ``value`` among the key's earlier rows, null if there is none.

    ``value`` must not fall as ``time`` rises. Rows are ordered by ``time``, then
    by ``first``: of rows at the same instant, those with the smaller one come
    earlier. Rows equal in both are not earlier than each other only if they
    are grouped before. Keys may be null.
    """
    spans = rows.withColumn("_span", F.floor(F.unix_micros(time) / F.lit(span_s * 1_000_000))).withColumn("_value", value)
    spans = spans.withColumn("_key", F.sha2(F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}), 256))
    order = [F.col(time), *([] if first is None else [first])]
    inside = Window.partitionBy("_key", "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spans.groupBy("_key", "_span").agg(F.max("_value").alias("_last"))
               .select("_key", "_span", F.max("_last").over(earlier).alias("_carried")))
    return (spans.withColumn("_inside", F.max("_value").over(inside)).join(carried, ["_key", "_span"])
            .withColumn(into, F.coalesce("_inside", "_carried"))
            .drop("_key", "_span", "_value", "_inside", "_carried"))

"""Helpers shared by the corpus operators: stored steps and distributed prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillguard.session import run_folder

# Words are runs of characters other than space and the controls tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"

# Each group's hash order is cut at the top 12 bits of the key: 4,096 ranges.
RANGE_SHIFT = 52


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read.
    """
    path = f"{run_folder(df.sparkSession, 'llm')}/{step}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text``, in order."""
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def prior_sums(rows: DataFrame, group: str, key: str, value: Column, into: str,
               ties: list[str]) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by ``key``, an evenly spread 64-bit hash, then by
    ``ties``. A group is cut into ranges of the hash, so a group that holds
    most rows is still summed by thousands of tasks; only one total per range
    is carried between them. ``group`` must not be null, and ``rows`` is read
    twice, so pass a stored table.
    """
    ranged = rows.withColumn("_range", F.shiftright(key, RANGE_SHIFT)).withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(group, "_range").agg(F.sum("_value").alias("_total"))
               .select(group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy(group, "_range").orderBy(key, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = ranged.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return (summed.join(offsets, [group, "_range"])
            .withColumn(into, F.col("_before") + F.col("_inside"))
            .drop("_range", "_value", "_before", "_inside"))

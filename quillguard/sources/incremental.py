"""Silver and gold tables that grow by loads instead of being rebuilt.

Every load writes its new rows into folders of its own and then a note that
names them. The note makes the load count: readers see only noted folders, so a
load that broke off leaves no trace in the tables and is simply run again. One
load runs at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quillguard.functions import text as T
from quillguard.operators import curate
from quillguard.streaming.batches import read_or_empty

SILVER_SCHEMA = ", ".join(["comment_text string", *[f"{c} double" for c in curate.SCORE_COLUMNS]])
GOLD_SCHEMA = ("comment_id string, comment_text string, comment_length int, word_count int, uppercase_ratio double, "
               "exclamation_count int, toxicity double, feature_timestamp timestamp")
NOTE_SCHEMA = ("load_month date, row_count bigint, invalid_count bigint, added_count bigint, duplicate_count bigint, "
               "silver_count bigint, load_number int, folder string")
REPORT_COLUMNS = ["load_month", "row_count", "invalid_count", "added_count", "duplicate_count", "silver_count"]


def _text_id(comment_id: Column) -> Column:
    """The content id, with one for the missing text, so that it meets itself in a join."""
    return F.coalesce(comment_id, F.lit("")).alias("_id")


@dataclass(frozen=True)
class CuratedTables:
    """The silver and gold comment tables under a folder."""

    root: str

    def loads(self, spark: SparkSession) -> DataFrame:
        """A row per finished load, with what it brought."""
        return read_or_empty(spark, f"{self.root}/loads", NOTE_SCHEMA)

    def _read(self, spark: SparkSession, part: str, schema: str, notes: list[Row] | None = None) -> DataFrame:
        # A note per load.
        folders = [n.folder for n in (self.loads(spark).collect() if notes is None else notes) if n.added_count]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{f}/{part}" for f in folders])

    def silver(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "silver", SILVER_SCHEMA)

    def gold(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "gold", GOLD_SCHEMA)

    def load(self, comments: DataFrame, month: dt.date | None = None) -> None:
        """Add the valid comments whose text silver lacks, once each; texts already there keep their row.

        Of the earlier loads only gold's content ids are read.
        """
        spark = comments.sparkSession
        notes = self.loads(spark).collect()
        number, held = max(((n.load_number, n.silver_count) for n in notes), default=(0, 0))
        valid = reduce(Column.__and__, [curate.valid_score(c) for c in curate.SCORE_COLUMNS])
        found = comments.agg(F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid")).first()
        known = self._read(spark, "gold", GOLD_SCHEMA, notes).select(_text_id(F.col("comment_id")))
        once = curate.silver_build(comments).withColumn("_id", _text_id(T.content_id("comment_text")))
        folder = f"{self.root}/parts/{uuid.uuid4().hex}"
        once.join(known, "_id", "left_anti").drop("_id").write.parquet(f"{folder}/silver")
        silver = spark.read.schema(SILVER_SCHEMA).parquet(f"{folder}/silver")
        curate.gold_features(silver).write.parquet(f"{folder}/gold")
        added = silver.count()
        note = (month, found.rows, found.rows - found.valid, added, found.valid - added, held + added, number + 1, folder)
        fields = [F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(note, (c.split() for c in NOTE_SCHEMA.split(", ")))]
        spark.range(1, numPartitions=1).select(*fields).write.mode("append").parquet(f"{self.root}/loads")


def load_by_month(comments: DataFrame, tables: CuratedTables, posted: str = "created_date") -> DataFrame:
    """Load comments month by month, those without a date last; returns the report of these loads.

    A month is read by a range of its dates, which a table stored by date answers
    from that month's files alone.
    """
    spark = comments.sparkSession
    before = tables.loads(spark).agg(F.max("load_number")).first()[0] or 0
    # One row per month.
    months = [r[0] for r in comments.select(F.trunc(posted, "month").alias("m")).distinct().orderBy(F.col("m").asc_nulls_last()).collect()]
    for month in months:
        start = F.lit(month).cast("timestamp")
        mine = F.col(posted).isNull() if month is None else (F.col(posted) >= start) & (F.col(posted) < F.add_months(start, 1).cast("timestamp"))
        tables.load(comments.filter(mine), month)
    return tables.loads(spark).filter(F.col("load_number") > before).select(*REPORT_COLUMNS)

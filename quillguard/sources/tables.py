"""Table reads and whole-table replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, name_or_sql: str) -> DataFrame:
    """A catalog table by name, or the result of a SQL query."""
    text = name_or_sql.strip()
    if " " in text:
        return spark.sql(text)
    return spark.table(text)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the Parquet files at ``path`` readable by name; they stay where they are."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")


def replace_table(df: DataFrame, name: str, path: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Create the namespace if missing, then create or replace a Parquet table.

    With ``path`` the table's files live there, for example in a shared
    warehouse folder; otherwise under the catalog's warehouse. Returns the
    table as now stored.
    """
    spark = df.sparkSession
    if "." in name:
        namespace = name.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return spark.table(name)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet folder (creating it) and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)

"""Shared helpers for the query plans: table paths and work folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillguard.session import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint root."""
    return run_folder(spark, job)


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")

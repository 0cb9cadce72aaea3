"""Expectation suite over silver comments, reported as a table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

@dataclass(frozen=True)
class Expectation:
    kind: str  # column_exists, not_null or unique
    column: str


# The default silver suite: seven columns must exist (toxicity is not among
# them), the text must be present and unique.
SILVER_SUITE = [
    Expectation("column_exists", "comment_text"),
    Expectation("column_exists", "severe_toxicity"),
    Expectation("column_exists", "obscene"),
    Expectation("column_exists", "sexual_explicit"),
    Expectation("column_exists", "identity_attack"),
    Expectation("column_exists", "insult"),
    Expectation("column_exists", "threat"),
    Expectation("not_null", "comment_text"),
    Expectation("unique", "comment_text"),
]


class ValidationFailed(RuntimeError):
    """Raised after the report is saved when an expectation failed."""

    def __init__(self, failed: list[tuple[str, str]], report_location: str | None):
        self.failed = failed
        self.report_location = report_location
        names = ", ".join(f"{k}({c})" for k, c in failed)
        super().__init__(f"validation failed: {names}; report at {report_location}")


def validation_report(df: DataFrame, suite: list[Expectation] = SILVER_SUITE) -> DataFrame:
    """One report row per expectation, computed in one pass plus one grouping.

    ``unique`` counts every non-null row whose value occurs more than once;
    nulls are ignored. Expectations on a missing column fail without a job.
    """
    present = set(df.columns)
    total = F.count(F.lit(1))
    aggs = [total.alias("n")]
    for i, e in enumerate(suite):
        if e.kind == "not_null" and e.column in present:
            aggs.append(F.count_if(F.col(e.column).isNull()).alias(f"e{i}"))
    counts = df.agg(*aggs)
    for i, e in enumerate(suite):
        if e.kind == "unique" and e.column in present:
            dup = (df.filter(F.col(e.column).isNotNull()).groupBy(e.column)
                   .agg(F.count(F.lit(1)).alias("c"))
                   .agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias(f"e{i}")))
            counts = _attach(counts, dup)
    rows = []
    for i, e in enumerate(suite):
        if e.kind == "column_exists":
            unexpected = F.lit(None).cast("bigint")
            success = F.lit(e.column in present)
        elif e.column not in present:
            unexpected = F.lit(None).cast("bigint")
            success = F.lit(False)
        else:
            unexpected = F.col(f"e{i}").cast("bigint")
            success = unexpected == 0
        rows.append(F.struct(F.lit(e.kind).alias("expectation"), F.lit(e.column).alias("column_name"),
                             F.col("n").cast("bigint").alias("element_count"),
                             unexpected.alias("unexpected_count"), success.alias("success")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _attach(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row aggregate next to another one-row aggregate."""
    key = "_one"
    return left.withColumn(key, F.lit(1)).join(one_row.withColumn(key, F.lit(1)), key).drop(key)


def failed_expectations(report: DataFrame) -> list[tuple[str, str]]:
    """The (expectation, column) pairs that failed; a handful of rows at most."""
    return [(r.expectation, r.column_name)
            for r in report.filter(~F.col("success")).select("expectation", "column_name").collect()]

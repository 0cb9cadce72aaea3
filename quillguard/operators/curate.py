"""Batch curation: bronze comments to silver and gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillguard.functions import text as T

TEXT = "comment_text"

# The seven annotation scores, in silver's column order.
SCORE_COLUMNS = [
    "toxicity", "severe_toxicity", "obscene", "sexual_explicit",
    "identity_attack", "insult", "threat",
]

SILVER_COLUMNS = [TEXT, *SCORE_COLUMNS]

GOLD_COLUMNS = [
    "comment_id", "comment_text", "comment_length", "word_count",
    "uppercase_ratio", "exclamation_count", "toxicity", "feature_timestamp",
]


def valid_score(c: Column | str) -> Column:
    """Present, not NaN and non-negative. NaN >= 0 holds in Spark, so NaN is tested apart."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (col >= 0)


def score_filter(df: DataFrame, scores: list[str] = SCORE_COLUMNS) -> DataFrame:
    """Rows whose scores are all valid; no upper bound, text not checked."""
    cond = F.lit(True)
    for c in scores:
        cond = cond & valid_score(c)
    return df.filter(cond)


def dedup_by_text(df: DataFrame, text: str = TEXT, prefer: list[str] | None = None) -> DataFrame:
    """One whole input row per exact text; all null texts form one group.

    The survivor is the row with the smallest value of ``prefer`` (default:
    the other columns in order), so reruns and retried tasks keep the same
    row. The aggregation runs map-side first, so a text repeated in a large
    share of the rows is reduced before the shuffle. Rows are grouped by a digest
    of the text, so sorting and shuffling compare short keys.
    """
    others = [c for c in df.columns if c != text]
    order = prefer if prefer is not None else others
    rest = [c for c in others if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in [*order, *rest, text]])).alias("_best")
    out = df.groupBy(F.sha2(F.col(text), 256).alias("_digest")).agg(best)
    return out.select(*[F.col(f"_best.{c}").alias(c) for c in df.columns])


def silver_project(df: DataFrame) -> DataFrame:
    """Text and the seven scores."""
    return df.select(*SILVER_COLUMNS)


def silver_build(bronze: DataFrame) -> DataFrame:
    """Project, drop rows with an invalid score, then keep one row per text.

    Filtering first means an invalid copy never displaces a valid one.
    """
    return dedup_by_text(score_filter(silver_project(bronze)))


def gold_features(silver: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One feature row per silver row; one build instant in every row."""
    ts = as_of if as_of is not None else F.current_timestamp()
    t = F.col(TEXT)
    return silver.select(
        T.content_id(t).alias("comment_id"),
        t.alias("comment_text"),
        T.comment_length(t).alias("comment_length"),
        T.word_count(t).alias("word_count"),
        T.uppercase_ratio_ascii(t).alias("uppercase_ratio"),
        T.exclamation_count(t).alias("exclamation_count"),
        F.col("toxicity"),
        ts.cast("timestamp").alias("feature_timestamp"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (nulls equal nulls, NaN equals NaN)."""
    return df.distinct()


def preview_rows(df: DataFrame, n: int = 20, order_by: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``order_by``: a top-n, not a full sort."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)


def dataset_shape(df: DataFrame) -> DataFrame:
    """Row count (every row) and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))

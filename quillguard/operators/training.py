"""Training frame: cleaning, labels, label statistics, fingerprint and split."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillguard.operators.prefix import running_totals

TEXT = "comment_text"
SCORE = "toxicity"
LABEL = "label"
SPLIT = "split"


class SplitError(ValueError):
    """A label has too few rows to be split."""


def drop_missing(df: DataFrame, text: str = TEXT, score: str = SCORE) -> DataFrame:
    """Text and score, without rows missing the text or the score (null or NaN)."""
    return (df.select(text, score)
            .filter(F.col(text).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score)))


def training_clean(df: DataFrame, text: str = TEXT, score: str = SCORE) -> DataFrame:
    """Distinct (text, score) pairs with both present: the training rows.

    ``distinct`` aggregates map-side first, so a pair repeated in a large
    share of the input is reduced before it is shuffled.
    """
    return drop_missing(df, text, score).distinct().withColumn(text, F.col(text).cast("string"))


def label_binarize(df: DataFrame, threshold: float = 0.5, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Label 1 when score >= threshold, else 0 (not ``>``, as MLlib's Binarizer uses)."""
    return df.withColumn(label, F.when(F.col(score) >= F.lit(threshold), 1).otherwise(0).cast("int"))


def label_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label, most frequent first; ties put the smaller label first."""
    return (df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.desc("row_count"), F.asc(label)))


def label_describe(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max.

    ``percentile`` is exact with linear interpolation; it keeps one count per
    distinct value, two for a 0/1 label.
    """
    x = F.col(label).cast("double")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    return df.agg(
        F.count(x).alias("row_count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max"),
    ).select("row_count", "mean", "std", "min",
             F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def approx_quartiles(df: DataFrame, score: str = SCORE, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable sketch; rank error about 1 / accuracy."""
    q = F.percentile_approx(score, [0.25, 0.5, 0.75], accuracy)
    return df.agg(q.alias("_q")).select(F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                                        F.col("_q")[2].alias("q75"))


def dataset_fingerprint(df: DataFrame, text: str = TEXT) -> DataFrame:
    """Order-free fingerprint: MD5 of ``n:s``, s the exact sum of each text's
    first 15 MD5 hex digits as an integer; first 8 hex digits kept."""
    h = F.conv(F.substring(F.md5(F.col(text)), 1, 15), 16, 10).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(h), F.lit(0).cast("decimal(38,0)")).alias("_s"))
    digest = F.md5(F.concat(F.col("row_count").cast("string"), F.lit(":"), F.col("_s").cast("string")))
    return agg.select("row_count", F.substring(digest, 1, 8).alias("fingerprint"))


def _ceil_share(n: int, share: Fraction) -> int:
    num = share.numerator * n
    return -(-num // share.denominator)


def split_cuts(n: int, test_share: str = "0.2", validation_share: str = "0.2") -> tuple[int, int]:
    """The last rank of the test rows and of the validation rows among ``n`` rows of one label."""
    test = _ceil_share(n, Fraction(test_share))
    return test, test + _ceil_share(n - test, Fraction(validation_share))


def stratified_split(df: DataFrame, seed: int = 42, label: str = LABEL, text: str = TEXT,
                     score: str = SCORE, test_share: str = "0.2", validation_share: str = "0.2",
                     labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Add ``split``: test, validation or train, in the given shares per label.

    Within a label of n rows, rows are ranked by MD5("{seed}:" + text), then
    score, then text; the first ceil(n * test_share) are test and the next
    ceil(rest * validation_share) validation. Ranks come from distributed
    running totals, so neither label is ever held by one task, and the result
    does not depend on row order or partitioning.
    """
    df = df.persist()
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    for lab in labels:
        if counts.get(lab, 0) < 2:
            raise SplitError(f"label {lab} has {counts.get(lab, 0)} rows; at least 2 are needed to split")
    test_cut, val_cut = {}, {}
    for lab, n in counts.items():
        test_cut[lab], val_cut[lab] = split_cuts(n, test_share, validation_share)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(text)))
    keyed = df.withColumn("_digest", digest)
    ranked = running_totals(
        keyed,
        range_value=F.conv(F.substring("_digest", 1, 12), 16, 10).cast("double"),
        order=[F.col("_digest"), F.col(score), F.col(text)],
        sums={"rank": F.lit(1)},
        partition=[label],
        rows=sum(counts.values()),
    )
    tc = F.lit(None).cast("bigint")
    vc = F.lit(None).cast("bigint")
    for lab in counts:
        tc = F.when(F.col(label) == lab, F.lit(test_cut[lab])).otherwise(tc)
        vc = F.when(F.col(label) == lab, F.lit(val_cut[lab])).otherwise(vc)
    rank = F.col("cum_rank")
    split = F.when(rank <= tc, "test").when(rank <= vc, "validation").otherwise("train")
    return ranked.select(*df.columns, split.alias(SPLIT))

"""What a model's scores mean: the share of toxic comments at each score.

The calibration is the non-decreasing function of the score with the least
squared error from the labels. Neighbouring scores whose shares would fall are
pooled until the shares rise strictly. Pooling a pooled part again changes
nothing, so ranges of scores are pooled in parallel and merged in rounds. Of n
rows, a pooled part keeps at most about n^(2/3) blocks, since only so many rising
fractions fit into n counts; that bounds the last merge and the stored result.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillguard.operators.evaluate import LABEL, PROBABILITY, SCORE_DECIMALS
from quillguard.operators.prefix import DEFAULT_ROWS_PER_RANGE, assign_ranges, range_count
from quillguard.session import cut_lineage

BLOCK_SCHEMA = "part bigint, score_from double, score_to double, row_count bigint, toxic_count bigint"
MERGED_AT_ONCE = 32


def _pool(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbours until the toxic share rises from each block to the next; whole numbers keep it exact."""
    ordered = blocks.sort_values("score_from")
    found: list[list] = []
    for start, end, rows, toxic in zip(*(ordered[c].tolist() for c in ("score_from", "score_to", "row_count", "toxic_count"))):
        while found and found[-1][3] * rows >= toxic * found[-1][2]:
            start, _, before, toxic_before = found.pop()
            rows, toxic = rows + before, toxic + toxic_before
        found.append([start, end, rows, toxic])
    out = pd.DataFrame(found, columns=["score_from", "score_to", "row_count", "toxic_count"])
    out.insert(0, "part", blocks["part"].iloc[0])
    return out


def fit_calibration(scored: DataFrame, label: str = LABEL, probability: str = PROBABILITY,
                    rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """One row per distinct calibrated probability, with its scores and counts; no rows for no input."""
    score = F.round(F.col(probability), SCORE_DECIMALS)
    points = cut_lineage(scored.groupBy(score.alias("score_from")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(label) == 1).alias("toxic_count")))
    parts = range_count(points.count(), rows_per_range)
    blocks = (assign_ranges(points, F.col("score_from"), parts, "part")
              .select(F.col("part").cast("bigint").alias("part"), "score_from", F.col("score_from").alias("score_to"), "row_count", "toxic_count"))
    while True:
        blocks = cut_lineage(blocks.groupBy("part").applyInPandas(_pool, BLOCK_SCHEMA))
        if parts == 1:
            break
        parts = math.ceil(parts / MERGED_AT_ONCE)
        blocks = blocks.withColumn("part", F.floor(F.col("part") / MERGED_AT_ONCE))
    return blocks.select((F.col("toxic_count") / F.col("row_count")).alias("calibrated_probability"),
                         "score_from", "score_to", "row_count", "toxic_count")


def calibrate(scored: DataFrame, calibration: DataFrame, probability: str = PROBABILITY) -> DataFrame:
    """Add ``calibrated_probability`` to scored rows.

    A score between two blocks takes the lower one's value, a score below all
    blocks the first one's. A null score, or an empty calibration, gives null.
    """
    # Bounded by the number of distinct shares, see above.
    steps = calibration.select("score_from", "calibrated_probability").orderBy("score_from").collect()
    if not steps:
        return scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    values = scored.sparkSession.createDataFrame([(float(i), s.calibrated_probability) for i, s in enumerate(steps)],
                                                 "_step double, calibrated_probability double")
    splits = [-math.inf, *[s.score_from for s in steps[1:]], math.inf]
    rounded = scored.withColumn("_score", F.round(F.col(probability), SCORE_DECIMALS))
    placed = Bucketizer(splits=splits, inputCol="_score", outputCol="_step", handleInvalid="keep").transform(rounded)
    return placed.join(F.broadcast(values), "_step", "left").drop("_step", "_score")

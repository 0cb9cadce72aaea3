"""How well a model separates toxic from harmless comments around each term.

Each area is a share of (toxic, harmless) pairs. Pairs with all comments of the
other class follow from two numbers per score, and pairs within a term from the
term's own scores, so no pairs are formed:

    only the harmless comment has the term = all toxic x the term's harmless - pairs within the term
    only the toxic comment has the term    = the term's toxic x all harmless - pairs within the term

Pairs are counted twice over, as whole numbers, so that ties stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillguard.functions import text as T
from quillguard.operators.evaluate import LABEL, PROBABILITY, SCORE_DECIMALS, curve_summary
from quillguard.operators.joins import lookup_join
from quillguard.operators.prefix import running_totals
from quillguard.session import cut_lineage

# A score that more than this share of the comments have, such as that of
# comments without a known term, is spread over tasks when it is looked up.
HOT_SCORE_SHARE = 0.001


def _times(a: Column, b: Column) -> Column:
    return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")


def _share(wins: Column, pairs: Column) -> Column:
    return F.try_divide(wins.cast("double"), 2 * pairs.cast("double"))


def term_bias(scored: DataFrame, text: str = "comment_text", label: str = LABEL, probability: str = PROBABILITY) -> DataFrame:
    """Per term: comments, toxic comments, and the areas within it, before it and behind it.

    Areas without a pair are null. Comments without a term count in the other comments' pairs.
    """
    scored = cut_lineage(scored.select(text, F.col(label).alias("label"), F.round(F.col(probability), SCORE_DECIMALS).alias("score")))
    points, toxic, harmless = curve_summary(scored, "label", "score")
    points = cut_lineage(points.select(
        "score", (F.col("pos") + F.col("neg")).alias("_rows"), (2 * F.col("tp") - F.col("pos")).alias("toxic_above"),
        (2 * (F.lit(harmless) - F.col("fp")) + F.col("neg")).alias("harmless_below")))
    hot = F.col("_rows") > max(1, int((toxic + harmless) * HOT_SCORE_SHARE))
    placed = lookup_join(scored, points, "score", hot=hot, salt_source=F.col(text))
    terms = placed.select("score", "label", "toxic_above", "harmless_below",
                          F.explode_outer(F.array_distinct(T.tokenize(text))).alias("term")).filter("term IS NOT NULL")
    per_score = terms.groupBy("term", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"),
        F.max("toxic_above").alias("toxic_above"), F.max("harmless_below").alias("harmless_below"))
    ranked = running_totals(per_score, range_value=-F.col("score"), order=[F.col("score").desc()], sums={"neg": F.col("neg")}, partition=["term"])
    found = ranked.groupBy("term").agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"),
        F.sum(_times(F.col("pos"), 2 * F.col("cum_neg") - F.col("neg"))).alias("lost"),
        F.sum(_times(F.col("neg"), F.col("toxic_above"))).alias("over_own_harmless"),
        F.sum(_times(F.col("pos"), F.col("harmless_below"))).alias("under_own_toxic"))
    p, n = F.col("p"), F.col("n")
    within = 2 * _times(p, n) - F.col("lost")
    return found.select(
        "term", (p + n).alias("comment_count"), p.alias("toxic_count"), _share(within, _times(p, n)).alias("subgroup_auc"),
        _share(F.col("over_own_harmless") - within, _times(F.lit(toxic) - p, n)).alias("bpsn_auc"),
        _share(F.col("under_own_toxic") - within, _times(p, F.lit(harmless) - n)).alias("bnsp_auc"))

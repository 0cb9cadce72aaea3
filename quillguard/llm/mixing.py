"""Mixing sources to target weights, cut exactly at each source's budget.

Documents get hash-random keys and are sorted by range within their source;
distributed prefix sums of their sizes then tell which documents a budget
covers. A budget above the source's own size repeats it in whole epochs and
cuts the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillguard.llm.common import BLANKS, prior_sums, stored, table

WORD = r"[^\x20\x09-\x0D]+"

# A source is never repeated more often than this.
MOST_EPOCHS = 3


def source_targets(sources: DataFrame) -> DataFrame:
    """Add each source's ``target`` to a table of (source, source_size, weight).

    The targets share the sum of all sizes by weight, but stop at three times
    their source's size; what is above is shared out again by weight. That
    ends at ``min(3 * size, level * weight)`` with one level for all sources,
    found here from running sums over the sources in the order in which a
    rising level would fill them. There is one row per source, not per
    document, so one task can order them.
    """
    filling = Window.orderBy("_full_at")
    total = sources.agg(F.sum("source_size").alias("_all"), F.sum("weight").alias("_weights"))
    steps = (sources.withColumn("_cap", MOST_EPOCHS * F.col("source_size"))
             .withColumn("_full_at", F.col("_cap") / F.col("weight"))
             .withColumn("_capped", F.sum("_cap").over(filling))
             .withColumn("_capped_weights", F.sum("weight").over(filling))
             .crossJoin(F.broadcast(total)))  # one row
    full = F.col("_capped") + F.col("_full_at") * (F.col("_weights") - F.col("_capped_weights")) <= F.col("_all")
    left = F.col("_weights") - F.col("_capped_weights")
    level = F.max_by(F.when(left > 0, (F.col("_all") - F.col("_capped")) / F.nullif(left, F.lit(0))),
                     F.when(full, F.col("_full_at")))
    everyone = Window.partitionBy()
    return (steps.withColumn("_level", F.coalesce(level.over(everyone), F.col("_all") / F.col("_weights")))
            .select("source", "source_size", "weight",
                    F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("weight")).alias("target")))


def mix(documents: DataFrame, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    Sources weigh 1, 2, 3, 1, ... in code point order; a null source is one
    more source, the last. ``taken`` counts repeats: at 2.5 epochs half of the
    source's documents are taken three times, the others twice, and one
    document is cut where the budget ends. A null or blank text has size 0
    and is never taken. An empty table gives an empty mix, and reruns agree.
    """
    sized = stored(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes")
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_rank", F.row_number().over(in_order))
               .withColumn("weight", (F.col("_rank") - 1) % 3 + 1))
    budgets = stored(source_targets(sources).withColumn("_source", F.xxhash64(F.col("source").isNull(), "source")),
                     "targets").drop("source")
    keyed = (sized.withColumn("_source", F.xxhash64(F.col("source").isNull(), "source"))
             .withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "size")))
    summed = prior_sums(keyed, "_source", "_key", F.col("size"), "_earlier", ["doc_id", "size"])
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least("size", budget - epochs * F.col("source_size") - F.col("_earlier")))
    return summed.join(budgets, "_source").select(
        "doc_id", "size", "source_size", "target", (epochs * F.col("size") + last).cast("long").alias("taken"),
        "source", "weight")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents."""
    return mix(table(spark, folder, "documents"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, with the columns they came with.

    A document taken more than once is repeated; one cut by the budget keeps
    its first words. Rows that share an id are taken as often as the most
    taken of them.
    """
    shares = mix(documents).filter("taken > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("taken").alias("_taken"), F.max_by("size", "taken").alias("_size"))
    left = F.col("_taken") - F.col("_copy") * F.col("_size")
    copies = (documents.join(shares, documents["doc_id"].eqNullSafe(F.col("_id")))
              .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.floor((F.col("_taken") - 1) / F.col("_size")).cast("int")))))
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD}(?:{BLANKS})?)"), F.lit(1)),
                                       F.lit(1), left.cast("int")), "")
    cut = copies.withColumn("text", F.when(left < F.col("_size"), first_words).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cut.select(documents.columns)

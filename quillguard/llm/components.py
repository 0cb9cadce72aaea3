"""Connected components of links between ids, in a few shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillguard.llm.common import stored


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with ``least``, the smallest b of its a."""
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")


def _tidy(pairs: DataFrame) -> DataFrame:
    return pairs.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The linked ids other than the smallest of each component, as ``a``, with that smallest id as ``b``.

    ``links`` has columns a and b. Two steps alternate until nothing changes:
    every id hands its larger neighbours, then its smaller ones, over to the
    smallest id that it knows. Neighbours are never gathered in a list, so an
    id linked with a third of all rows is one row per task of an aggregate.
    """
    now = stored(_tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _tidy(_to_least(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
        smaller = _to_least(larger)
        now = stored(_tidy(smaller.select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
            .select("l.a", "l.b")), "links")
    return now


def _state(pairs: DataFrame) -> tuple:
    """Row count and an order-free hash, to see when a step changes nothing."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

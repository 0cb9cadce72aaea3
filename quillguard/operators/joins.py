"""Joins against a keyed lookup table of unknown size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows, and bytes of keys, are broadcast. A row of
# a model or vocabulary table is a term and a few numbers. Most terms are short,
# but a text without white space is one term, whatever its length.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_KEY_BYTES = 100_000_000

# Number of copies of a hot key on the lookup side when it is not broadcast.
DEFAULT_SALTS = 64


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                hot: Column | None = None, salt_source: Column | None = None,
                lookup_rows: int | None = None,
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                broadcast_key_bytes: int = DEFAULT_BROADCAST_KEY_BYTES,
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``big`` to ``lookup``, which holds one row per ``key``.

    The lookup side is measured first and broadcast only under
    ``broadcast_rows`` and ``broadcast_key_bytes``. Above that it is a shuffle join; lookup rows flagged
    by ``hot`` (for a vocabulary, terms found in a large share of documents)
    are copied ``salts`` times and the matching big-side rows spread over the
    copies by ``salt_source``, so no single task receives a hot key's rows.
    Cold keys keep one copy, so the lookup side grows only by its hot keys.
    """
    n = lookup_rows if lookup_rows is not None else lookup.count()
    if n <= broadcast_rows and _key_bytes(lookup, key) <= broadcast_key_bytes:
        return big.join(F.broadcast(lookup), key, how)
    if hot is None or salt_source is None:
        return big.join(lookup, key, how)
    flagged = lookup.withColumn("_hot", hot)
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = flagged.withColumn("_salt", F.explode(copies))
    hot_keys = flagged.filter("_hot").select(key, F.lit(True).alias("_is_hot"))
    marked = big.join(F.broadcast(hot_keys), key, "left") if _small(hot_keys, broadcast_rows) and _key_bytes(hot_keys, key) <= broadcast_key_bytes \
        else big.join(hot_keys, key, "left")
    spread = marked.withColumn(
        "_salt", F.when(F.col("_is_hot"), F.pmod(F.xxhash64(salt_source), F.lit(salts))).otherwise(F.lit(0)))
    return spread.join(salted_lookup, [key, "_salt"], how).drop("_salt", "_is_hot", "_hot")


def _key_bytes(df: DataFrame, key: str) -> int:
    return df.agg(F.sum(F.octet_length(F.col(key).cast("string")))).first()[0] or 0


def _small(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit

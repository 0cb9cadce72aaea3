"""Exact deduplication against a minimal perfect hash of the digests seen before.

The index of earlier texts is split into buckets by digest. A bucket holds a
minimal perfect hash over its distinct digests: every digest has its own slot,
and the slot stores the full digest, the id of the row that stays and the
number of copies. A new digest is looked up in its slot and compared byte by
byte, since a hash of this kind gives a slot to strangers too. Digests that
are not in the index form groups of their own.

Only digests and ids are shuffled, and copies are combined before they are, so
a text that makes up a third of all rows reaches a bucket as one row per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.llm.common import stored, table, text_or_empty

DIGESTS_PER_BUCKET = 50_000
DIGEST_BYTES = 32

INDEX_SCHEMA = "bucket long, levels array<binary>, digests binary, keep_ids array<long>, sizes array<long>"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long, seen_before boolean"


def digest_rows(rows: DataFrame) -> DataFrame:
    """Id and SHA-256 of every text as it is; a null text counts as empty."""
    return rows.select("doc_id", F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"))


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest falls on a level; ``words`` holds its four 64-bit parts."""
    mixed = words[:, 1] + np.uint64(level) * (words[:, 2] | np.uint64(1))
    mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) % np.uint64(size)


def _words(digests: np.ndarray) -> np.ndarray:
    return digests.view("<u8").reshape(-1, DIGEST_BYTES // 8)


def build_levels(digests: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Minimal perfect hash of distinct digests: its bit levels, and each digest's slot.

    On each level a digest alone in its position takes it; the others try the
    next level. A slot is the number of taken positions before its own.
    """
    left, levels, slots, before = np.arange(len(digests)), [], np.empty(len(digests), np.int64), 0
    words = _words(digests)
    while len(left):
        size = 8 * -(-len(left) // 8)
        at = _positions(words[left], len(levels), size).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        taken = alone[at]
        slots[left[taken]] = before + np.cumsum(alone)[at[taken]] - 1
        before += int(taken.sum())
        levels.append(np.packbits(alone).tobytes())
        left = left[~taken]
    return levels, slots


def find_slots(levels: list[bytes], digests: np.ndarray) -> np.ndarray:
    """The only slot each digest can have, or -1; the caller compares the bytes."""
    slots, left, before = np.full(len(digests), -1, np.int64), np.arange(len(digests)), 0
    words = _words(digests)
    for level, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        at = _positions(words[left], level, len(bits)).astype(np.int64)
        taken = bits[at] == 1
        slots[left[taken]] = before + np.cumsum(bits, dtype=np.int64)[at[taken]] - 1
        before += int(bits.sum())
        left = left[~taken]
    return slots


def _matrix(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, digests)), np.uint8).reshape(-1, DIGEST_BYTES)


def _index_bucket(groups: pd.DataFrame) -> pd.DataFrame:
    digests = _matrix(groups["digest"])
    levels, slots = build_levels(digests)
    order = np.argsort(slots)
    return pd.DataFrame({
        "bucket": [groups["bucket"].iloc[0]], "levels": [levels], "digests": [digests[order].tobytes()],
        "keep_ids": [groups["keep_id"].to_numpy()[order]], "sizes": [groups["group_size"].to_numpy()[order]]})


def _merge_bucket(index: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """Groups of one bucket after the new rows: the index's slots brought up to date, then the strangers."""
    parts = []
    stranger = np.ones(len(new), bool)
    if len(index):
        held = index.iloc[0]
        digests = np.frombuffer(held["digests"], np.uint8).reshape(-1, DIGEST_BYTES)
        keep, size = np.array(held["keep_ids"], np.int64), np.array(held["sizes"], np.int64)
        if len(new):
            wanted = _matrix(new["digest"])
            slots = find_slots(list(held["levels"]), wanted)
            stranger = (slots < 0) | (digests[slots] != wanted).any(axis=1)
            member = slots[~stranger]
            keep[member] = np.maximum(keep[member], new["keep_id"].to_numpy()[~stranger])
            size[member] += new["group_size"].to_numpy()[~stranger]
        parts.append(pd.DataFrame({"digest": [d.tobytes() for d in digests], "keep_id": keep,
                                   "group_size": size, "seen_before": True}))
    if stranger.any():
        parts.append(new.loc[stranger, ["digest", "keep_id", "group_size"]].assign(seen_before=False))
    return pd.concat(parts, ignore_index=True)


def _groups(digests: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct digest, with its bucket."""
    lowest = F.lit(-(2 ** 63))
    return (digests.groupBy("digest")
            .agg(F.max(F.coalesce("doc_id", lowest)).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))))


def build_index(digests: DataFrame, buckets: int) -> DataFrame:
    """The index of ``digests``: one row per bucket."""
    return _groups(digests, buckets).groupBy("bucket").applyInPandas(_index_bucket, INDEX_SCHEMA)


def merge_into_index(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct digest of the index and the new rows together."""
    return (index.groupBy("bucket").cogroup(_groups(digests, buckets).groupBy("bucket"))
            .applyInPandas(_merge_bucket, GROUP_SCHEMA))


def deduplicate(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Group the equal texts of an earlier and a later load.

    Returns a row per input row with the id that stays, the largest of its
    group, the group's size and the text's SHA-256. Null and empty texts are
    equal. Rows that repeat the id that stays are all marked as kept; a null
    id counts as the smallest. Either load may be empty.
    """
    earlier, later = stored(digest_rows(earlier), "earlier"), stored(digest_rows(later), "later")
    buckets = 1 + (earlier.count() + later.count()) // DIGESTS_PER_BUCKET
    index = stored(build_index(earlier, buckets), "index")
    groups = merge_into_index(index, later, buckets)
    # Copies of one text make a skewed key here; the rows are small, and adaptive execution splits them.
    named = earlier.unionByName(later).join(groups, "digest")
    lowest = F.lit(-(2 ** 63))
    return named.select(
        "doc_id", F.when(F.col("keep_id") != lowest, F.col("keep_id")).alias("keep_id"), "group_size",
        (F.coalesce("doc_id", lowest) == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "seen_before")


def deduplicate_table(documents: DataFrame) -> DataFrame:
    """Deduplicate one table as two loads: the ids up to the middle one, then those after it."""
    middle = documents.agg(F.percentile_approx("doc_id", 0.5, 1000)).first()[0]
    later = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    return deduplicate(documents.filter(~later), documents.filter(later))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents; the newest copy stays."""
    return deduplicate_table(table(spark, folder, "documents"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without repeated texts: of equal texts, one row with the largest id stays."""
    digest = F.sha2(F.coalesce(documents["text"], F.lit("")), 256)
    repeated = stored(
        deduplicate_table(documents).filter("group_size > 1")
        .groupBy(F.col("doc_id").alias("_copy_id"), F.col("text_sha256").alias("_copy_text"), F.col("kept").alias("_kept"))
        .agg(F.count(F.lit(1)).alias("_rows")).filter("not _kept or _rows > 1"), "repeated")
    same = documents["doc_id"].eqNullSafe(F.col("_copy_id")) & (digest == F.col("_copy_text"))
    # Rows that repeat the id that stays as well as its text leave one of them.
    once = (documents.join(repeated.filter("_kept"), same, "left_semi").withColumn("_copy_text", digest)
            .dropDuplicates(["doc_id", "_copy_text"]).drop("_copy_text"))
    return documents.join(repeated, same, "left_anti").unionByName(once)

"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets.

A document is the set of its five-word shingles. Each random permutation
of the shingles gives two values, the smallest and the largest, so a signature
needs half the permutations that minima alone would. Signatures are cut into
bands; documents that agree on a band are candidates. Candidates are gathered
by the connected components of these agreements, not as pairs, and within a
component every pair of sets that could be similar enough is compared in full;
the rarest shingles of each tell which could.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.llm.common import stored, table, text_or_empty, words
from quillguard.llm.components import connected_components

SHINGLE_WORDS = 5
LEAST_PERCENT = 85

PERMUTATIONS = 126
MOST_MISSED = 1e-5

# Shingles compared in one task; larger components are compared in blocks.
BLOCK_SHINGLES = 2_000_000

# Up to this many sets, comparing all is faster than looking for those that can be similar.
FEW_SETS = 40

_RANDOM = np.random.default_rng(20_240_601)
_FACTORS = (_RANDOM.integers(0, 2 ** 31, PERMUTATIONS, np.uint32) << 1) | 1
_SHIFTS = _RANDOM.integers(0, 2 ** 32, PERMUTATIONS, np.uint32)
_MIX = _RANDOM.integers(0, 2 ** 63, 2 * PERMUTATIONS, np.uint64) * 2 + 1

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingles(text: Column) -> Column:
    """Hashes of a text's five-word shingles, with repeats; of all its words if they are fewer."""
    found = words(F.translate(text, _UPPER, _LOWER))

    def hashes(of: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(of) - SHINGLE_WORDS)
        return (F.when(F.size(of) >= SHINGLE_WORDS, F.transform(
            places, lambda i: F.xxhash64(*(F.get(of, i + k) for k in range(SHINGLE_WORDS)))))
            .when(F.size(of) > 0, F.array(F.xxhash64(of))).otherwise(F.array().cast("array<bigint>")))

    # Bound once as a lambda's argument, so that the words are not split again for every use.
    return F.flatten(F.transform(F.array(found), hashes))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value under each permutation, then the largest; ``hashes`` is not empty."""
    small = (hashes.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    least, most = np.full(PERMUTATIONS, 2 ** 32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for at in range(0, len(small), 1024):
        values = small[at:at + 1024, None] * _FACTORS + _SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
        np.maximum(most, values.max(axis=0), out=most)
    return np.concatenate([least, most])


def band_values(percent: int) -> int:
    """The most values a band can have for sets ``percent`` alike to share a band almost surely.

    85 % gives 36 bands of 7 values, which miss a pair once in a million, and
    80 % gives 42 bands of 6, which miss three in a million.
    """
    return max(n for n in range(1, PERMUTATIONS + 1) if PERMUTATIONS % n == 0
               and (1 - (percent / 100) ** n) ** (2 * PERMUTATIONS // n) <= MOST_MISSED)


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit key per document and band of ``width`` values; equal keys mean equal bands of equal number."""
    bands = 2 * PERMUTATIONS // width
    values = signatures.reshape(-1, bands, width).astype(np.uint64)
    mixed = ((values * _MIX.reshape(bands, width)).sum(axis=2, dtype=np.uint64)
             + np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def signed_documents(documents: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Id, size of the shingle set, a digest of the set and the band keys of every document."""
    width = band_values(percent)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes, digests, found = [], [], []
            for row in batch["shingles"]:
                distinct = np.unique(row.values.to_numpy())
                sizes.append(len(distinct))
                digests.append(hashlib.blake2b(distinct.tobytes(), digest_size=16).digest())
                found.append(signature(distinct) if len(distinct) else np.zeros(2 * PERMUTATIONS, np.uint32))
            keys = [k if n else None for n, k in zip(sizes, band_keys(np.stack(found), width))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_digest", "bands"])

    return documents.select("doc_id", shingles(text_or_empty()).alias("shingles")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_digest binary, bands array<long>")


class RareFirst:
    """Which of many sets may be similar, by the rarest elements of each.

    Two sets that share ``percent`` of their elements have one in common among
    the rarest of each, however few these are: if all of them differed, too few
    would be left. So pages that share only a template never meet.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, percent: int) -> None:
        rarity = np.argsort(np.argsort(np.bincount(codes), kind="stable"))[codes]
        sizes = np.diff(starts)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        by_rarity = np.lexsort((rarity, owner))
        place = np.arange(len(codes)) - starts[:-1][owner]
        first = place <= (sizes - -(-sizes * percent // 100))[owner]
        self.elements, self.sets = codes[by_rarity][first], owner[first]
        self.of_set = np.searchsorted(self.sets, np.arange(len(sizes) + 1))
        by_element = np.argsort(self.elements, kind="stable")
        self.holders = self.sets[by_element]
        self.of_element = np.searchsorted(self.elements[by_element], np.arange(len(codes) + 1))

    def after(self, i: int, end: int) -> np.ndarray:
        """Sets from ``i + 1`` up to ``end`` that may be similar to set ``i``."""
        found = [self.holders[self.of_element[e]:self.of_element[e + 1]] for e in self.elements[self.of_set[i]:self.of_set[i + 1]]]
        found = np.unique(np.concatenate(found))
        return found[(found > i) & (found < end)]


def link_sets(sets: list[np.ndarray], percent: int = LEAST_PERCENT) -> np.ndarray:
    """For each set, the place of the first set of its component of similar sets.

    Every set is compared on its full content with all that can be similar and
    are not linked with it yet. In a few sets that is every one of about its
    size; among many, those that share one of its rarest elements.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    marked = np.zeros(len(codes), np.uint8)
    ends = np.searchsorted(sizes * percent, sizes * 100, side="right")
    group = np.arange(len(sets))
    possible = RareFirst(codes, starts, percent) if len(sets) > FEW_SETS else None
    for i in range(len(sets) - 1):
        others = possible.after(i, ends[i]) if possible else np.arange(i + 1, ends[i])
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = 1
        lengths = sizes[others]
        at = np.cumsum(lengths) - lengths
        content = np.arange(lengths.sum()) + np.repeat(starts[others] - at, lengths)
        shared = np.add.reduceat(marked[codes[content]], at, dtype=np.int64)
        marked[own] = 0
        near = others[100 * shared >= percent * (sizes[i] + lengths - shared)]
        joined = np.unique(group[near])
        joined = joined[joined != group[i]]
        if len(joined):
            least = min(group[i], joined[0])
            group[np.isin(group, np.append(joined, group[i]))] = least
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, order)
    out = np.empty(len(sets), np.int64)
    out[order] = first[group]
    return out


def _link_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    links = []
    for _, members in rows.groupby("component", sort=False):
        ids = members["doc_id"].to_numpy()
        first = ids[link_sets([np.unique(np.asarray(s)) for s in members["shingles"]], percent)]
        links.append(pd.DataFrame({"a": ids, "b": first})[ids != first])
    return pd.concat(links)


def similar_sets(documents: DataFrame, candidates: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Links between similar documents of the same candidate component.

    ``candidates`` has doc_id, component and n_shingles. A component too large
    for one task is cut into chunks, and every two chunks meet in a block, so
    no pair is left out. The links returned connect what is similar; they are
    not all similar pairs.
    """
    sizes = stored(candidates.groupBy("component").agg(F.sum("n_shingles").alias("total")), "components")
    bins = 1 + (sizes.agg(F.sum("total")).first()[0] or 0) * 2 // BLOCK_SHINGLES
    chunks = F.ceil(F.col("total") * 2 / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks"))
    blocks = F.when(F.col("total") <= BLOCK_SHINGLES, F.array(F.pmod(F.xxhash64("component"), F.lit(bins)))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.xxhash64(
            "component", F.least(own, other.cast("long")), F.greatest(own, other.cast("long")))))
    placed = (candidates.join(sizes, "component").withColumn("chunks", chunks)
              .select("doc_id", "component", F.explode(blocks).alias("block")))
    # Texts are moved, not shingles, which are larger.
    return (documents.select("doc_id", text_or_empty().alias("text")).join(placed, "doc_id").repartition("block")
            .select("block", "component", "doc_id", shingles(F.col("text")).alias("shingles"))
            .groupBy("block").applyInPandas(lambda rows: _link_block(rows, percent), "a long, b long"))


def near_duplicates(documents: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """The component of near-duplicates of every document, named by its smallest id.

    Documents are linked if at least ``percent`` of their shingles, taken
    together, are shared. A text without words has no shingles and is linked with
    nothing; nor is a row without id. Rows that repeat an id are one document.
    """
    signed = stored(signed_documents(documents, percent), "signed")
    # Equal sets are alike in full: the smallest id speaks for them from here on.
    speakers = stored(signed.filter("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("speaker")), "speakers")
    distinct = signed.join(speakers.withColumnRenamed("speaker", "doc_id"), ["set_digest", "doc_id"])
    agreed = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = agreed.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("_last")).filter("_last > b")
    grouped = connected_components(agreed.join(shared, "band").select(F.col("doc_id").alias("a"), "b"))
    members = grouped.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(
        grouped.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct())
    candidates = stored(distinct.select("doc_id", "n_shingles").join(members, "doc_id"), "candidates")
    similar = connected_components(similar_sets(documents, candidates, percent))
    named = speakers.join(similar, F.col("speaker") == F.col("a"), "left").select(
        "set_digest", F.coalesce("b", "speaker").alias("_component"))
    return signed.join(named, "set_digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("_component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents."""
    return near_duplicates(table(spark, folder, "documents"))


def drop_near_duplicates(documents: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    repeated = near_duplicates(documents, percent).filter("not kept").select(F.col("doc_id").alias("_repeated")).distinct()
    return documents.join(repeated, documents["doc_id"] == F.col("_repeated"), "left_anti")

"""Sharding by a weighted hash tree of regions, racks and shards.

A row descends the tree: at each node every child draws a number from the
row's key and the child's name, scaled by the child's weight, and the
smallest draw wins. A child therefore receives rows in proportion to its
weight, and changing a weight moves rows only into or out of the nodes on
that path: siblings never exchange rows with each other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.llm.common import prior_sums, stored, table, text_or_empty

ROOT = "/"


class Shard(NamedTuple):
    """One leaf of the tree. Names are free text without a slash."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> list[Shard]:
    """A tree with the same number of racks per region and shards per rack, all of weight 1."""
    return [Shard((r * racks + k) * shards + s, f"region{r}", f"rack{k}")
            for r in range(regions) for k in range(racks) for s in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, opened as a region of its own.

    Only the new region's draw is added at the top, so rows move into the new
    shard and nowhere else. (A shard added to an existing rack also moves
    rows between the shards below the region whose weight grew.)
    """
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"region-of-{number}", "rack0", weight)]


def _children(tree: list[Shard]) -> dict[str, dict[str, float]]:
    """Each inner node's children with their weights, the sums of their shards' weights."""
    nodes: dict[str, dict[str, float]] = {}
    for shard in tree:
        if shard.weight <= 0:
            continue
        path = [ROOT, f"/{shard.region}", f"/{shard.region}/{shard.rack}",
                f"/{shard.region}/{shard.rack}/{shard.number}"]
        for parent, child in zip(path, path[1:]):
            below = nodes.setdefault(parent, {})
            below[child] = below.get(child, 0.0) + shard.weight
    return nodes


def leaf_path(key: Column, tree: list[Shard]) -> Column:
    """The path ``/region/rack/shard`` that ``key`` descends to."""
    nodes = _children(tree)
    lookup = F.create_map(*[part for parent, below in nodes.items() for part in (
        F.lit(parent), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight"))
                                 for c, w in below.items()]))])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    at = F.lit(ROOT)
    for _ in range(3):
        at = F.array_min(F.transform(lookup[at], draw))["name"]
    return at


def assign(rows: DataFrame, key: str, tree: list[Shard], into: str = "shard") -> DataFrame:
    """Add the shard number of each row; rows with a null key share one shard."""
    path = F.split(leaf_path(F.col(key), tree), "/")
    return rows.withColumn(into, F.element_at(path, -1).cast("int"))


def shard_documents(documents: DataFrame, tree: list[Shard]) -> DataFrame:
    """Place documents by id and number the rows of each shard from 0.

    The id and the tree alone decide the shard, whatever the text. ``size``
    is the text's UTF-8 bytes plus 1; a null text counts as empty. Rows that
    repeat an id go to the same shard and get slots of their own. An empty
    table gives an empty result; other columns are ignored.
    """
    text = text_or_empty()
    slim = documents.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
                            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    placed = assign(assign(slim, "doc_id", tree), "doc_id", with_new_region(tree), "grown_shard")
    placed = stored(placed.withColumn("_key", F.xxhash64(F.lit("slot"), "doc_id", "text_crc32")), "shards")
    return prior_sums(placed, "shard", "_key", F.lit(1), "slot", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 equal shards, and where each would go with a 17th."""
    return shard_documents(table(spark, folder, "documents"), even_tree())

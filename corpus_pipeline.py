"""From raw documents to packed training sequences.

    import corpus_pipeline
    packed = corpus_pipeline.run(spark, "/data/corpus")

Every stage reads all that the one before it kept and writes what it keeps to
the cluster's shared folder. All stages but the last return the columns of
documents; the last returns the packed sequences: their token ids, and where
each piece of a document lies in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillguard.llm import exact_dedup, minhash, mixing, packing, toxicity
from quillguard.llm.common import stored, table
from quillguard.llm.tokens import vocabulary_path

NEAR_PERCENT = 80


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity grammar rejects."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates, which share at least 80 % of their shingles."""
    return minhash.drop_near_duplicates(docs, NEAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents may be left out, cut or repeated."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.packed_sequences(docs, vocabulary_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

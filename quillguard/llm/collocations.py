"""Phrases whose words occur together more often than chance, from a weighted de Bruijn graph.

Nodes of the graph are runs of up to four words, and an edge, a run of five,
joins the two that overlap in it. Every place in a text gives the longest run
that starts there: an edge, or a shorter run where a piece of text ends. How
often a shorter phrase occurs is then the flow that leaves its node, the
weights of all edges that begin with it, plus the pieces that end there; texts
are not counted again for every length. A phrase that almost always goes on in
the same way lies on a path without branches and is left to the longer phrase.

Most runs of two or three words are rare, and no frequent phrase holds a rare
one. So these are first counted in hashed cells, a table of fixed size, and the
graph's runs end where a cell is rare. Cells count too much at worst, so no
phrase is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillguard.llm.common import stored, table
from quillguard.session import spread

LEAST_COUNT = 100
LONGEST = 5
MOST_PHRASES = 2000

# Cells for counts of runs of up to three words. Their bitmap takes 32 MB at every size of corpus. With more than
# about ``least`` runs a cell it lets all runs through: slower, but as right. Raise ``least`` with the corpus.
CELLS = 1 << 28
BITMAP_BITS = 32_768

# Bytes of text read together; a longer text is read alone.
CHUNK_BYTES = 2_000_000

UNKNOWN_LANGUAGE = "und"

# What each byte is: 0 part of a word, 1 a blank between words, 2 the end of a piece.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*b" \t"]] = 1
_KINDS[[*b".,;:!?\n\v\f\r"]] = 2

_ODD = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class Words(NamedTuple):
    """The words of some texts in order, as places in a vocabulary.

    ``joined`` tells whether the next word belongs to the same piece of text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    joined: np.ndarray
    language: np.ndarray

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cells of every word, of every word with the next one, and with the next two."""
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in self.vocabulary.to_pylist()], np.uint64)[self.codes]
        hashes = (hashes ^ self.language) * _ODD[0]
        pairs = hashes[:-1] * _ODD[1] ^ (hashes[1:] + _ODD[2])
        triples = pairs[:-1] * _ODD[0] ^ (hashes[2:] + _ODD[1])
        return tuple(((h ^ h >> np.uint64(31)) * _ODD[2] >> np.uint64(33)).astype(np.int64) % CELLS
                     for h in (hashes, pairs, triples))


def read_words(texts: list[bytes], languages: list[int]) -> Words:
    """The words of ``texts`` with A-Z in lower case; ``languages`` has a number for each text."""
    joined_text = b"\n".join(texts).lower()
    content = np.frombuffer(joined_text, np.uint8)
    kinds = _KINDS[content]
    inside = kinds == 0
    first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    sizes = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1 - first
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(content[inside])])
    found = words.dictionary_encode()
    pieces = np.cumsum(kinds == 2, dtype=np.int32)[first]
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    language = np.array(languages, np.uint64)[np.searchsorted(starts, first, side="right") - 1]
    return Words(found.dictionary, found.indices.to_numpy(), pieces[1:] == pieces[:-1], language)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], Words]]:
    """Words of chunks of texts, with the names of their numbered languages."""
    names: dict[str, int] = {}
    texts, languages, size = [], [], 0
    for batch in batches:
        for text, name in zip(batch["text"].cast(pa.binary()), batch["lang"].to_pylist()):
            if texts and size + text.as_buffer().size > CHUNK_BYTES:
                yield list(names), read_words(texts, languages)
                texts, languages, size = [], [], 0
            texts.append(text.as_py())
            languages.append(names.setdefault(name, len(names)))
            size += len(texts[-1])
    if texts:
        yield list(names), read_words(texts, languages)


def _language_hashes(names: list[str], words: Words) -> Words:
    """Words with hashes for languages, which are the same in every task."""
    hashes = np.array([xxhash.xxh3_64_intdigest(n) for n in names], np.uint64)
    return words._replace(language=hashes[words.language.astype(np.int64)])


def count_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many runs of one to three words fall into each cell."""
    for names, words in _read(batches):
        if not len(words.codes):
            continue
        single, pairs, triples = _language_hashes(names, words).cells()
        both = words.joined[:-1] & words.joined[1:]
        cells, counts = np.unique(np.concatenate([single, pairs[words.joined], triples[both]]).astype(np.int32), return_counts=True)
        for at in range(0, len(cells), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(cells[at:at + 100_000]), pa.array(counts[at:at + 100_000])], ["cell", "n"])


def frequent_cells(documents: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the cells that hold at least ``least`` runs: ``CELLS`` bits, whatever the corpus."""
    cells = (documents.mapInArrow(count_cells, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= least).select((F.col("cell") + F.lit(1).cast("long")).alias("cell")))
    parts = (cells.groupBy(F.bitmap_bucket_number("cell").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    bitmap = np.zeros((CELLS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def longest_runs(words: Words, frequent: np.ndarray) -> pa.Table:
    """How often each run of up to five words starts, broken where two or three words are rare.

    A rare word gives an empty run. Column ``w0`` is the first word's place in the vocabulary.
    """
    def known(cells: np.ndarray) -> np.ndarray:
        return (frequent[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)

    single, pairs, triples = map(known, words.cells())
    columns = {"w0": np.where(single, words.codes, -1)}
    # Whether the next word goes on a run that ends at a word, and one that came in from the word before.
    second = np.concatenate([words.joined & pairs, np.zeros(LONGEST, bool)])
    third = np.concatenate([triples, np.zeros(LONGEST, bool)])
    alive, size = columns["w0"] >= 0, len(words.codes)
    codes = np.concatenate([words.codes, np.zeros(LONGEST, words.codes.dtype)])
    for i in range(1, LONGEST):
        alive = alive & second[i - 1:i - 1 + size]
        if i > 1:
            alive &= third[i - 2:i - 2 + size]
        columns[f"w{i}"] = np.where(alive, codes[i:i + size], -1)
    return pa.table(columns | {"language": words.language}).group_by(
        [*columns, "language"], use_threads=False).aggregate([([], "count_all")])


def graph_edges(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The weighted edges of every language's graph: the words of a run, joined by spaces, and its count."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, words in _read(batches):
            if not len(words.codes):
                continue
            language = words.language.astype(np.int64)
            found = longest_runs(_language_hashes(names, words), shared.value)
            hashed = {xxhash.xxh3_64_intdigest(n): n for n in names}
            spelled = [words.vocabulary.take(pc.if_else(pc.less(c, 0), None, c)).cast(pa.large_string())
                       for c in (found[f"w{i}"].combine_chunks() for i in range(LONGEST))]
            spelled[0] = spelled[0].fill_null("")
            text = pc.binary_join_element_wise(*spelled, pa.scalar(" ", pa.large_string()), null_handling="skip").cast(pa.string())
            lang = pa.array([hashed[h] for h in found["language"].to_pylist()], pa.string())
            yield from pa.table({"lang": lang, "run": text, "n": found["count_all"]}).to_batches(100_000)

    return documents.mapInArrow(runs, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _first(words: Column, count: Column | int) -> Column:
    return F.array_join(F.slice(words, 1, count), " ")


def phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """Count of every phrase that occurs ``least`` times: the flow out of its node and the pieces that end there.

    The empty phrase is where all words start, so its count is that of all words.
    """
    words = F.filter(F.split("run", " "), lambda w: w != "")
    flows = F.explode(F.transform(F.sequence(F.lit(0), F.size("words")), lambda k: F.struct(
        k.alias("length"), _first(F.col("words"), k).alias("phrase"))))
    return (edges.select("lang", "n", words.alias("words")).select("lang", "n", flows.alias("flow"))
            .groupBy("lang", "flow.length", "flow.phrase").agg(F.sum("n").alias("a"))
            .filter((F.col("a") >= least) | (F.col("length") == 0)))


def scored_phrases(counts: DataFrame, percent: int = 100) -> DataFrame:
    """Phrases of two words or more that no longer phrase stands for, with their weakest cut.

    A cut into two parts scores 1000 times how much more often the parts meet
    than they would by chance, rounded down. A phrase is dropped if one that is
    a word longer has ``percent`` of its count; a still longer one can't have
    more.
    """
    phrases = counts.filter("length >= 2").withColumn("words", F.split("phrase", " "))
    inner = F.explode(F.array(_first(F.col("words"), F.col("length") - 1), F.array_join(F.slice("words", 2, F.size("words")), " ")))
    longer = (phrases.filter("length >= 3").select("lang", "a", inner.alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent)))
    cuts = F.explode(F.transform(F.sequence(F.lit(1), F.col("length") - 1), lambda k: F.struct(
        k.alias("at"), _first(F.col("words"), k).alias("left"),
        F.array_join(F.slice("words", k + 1, F.size("words")), " ").alias("right"))))
    lefts, rights = (counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(side[0])) for side in ("left", "right"))
    total = counts.filter("length = 0").select("lang", F.col("a").alias("n"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"], exact["l"] * exact["r"])
    return (kept.select("lang", "phrase", "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
            .join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(total, "lang")
            .withColumn("score", score)
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "at", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def best_phrases(scored: DataFrame, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` best phrases of each language, ranked from 1.

    Each language is first cut down in many parts, so that no task sorts all phrases of one.
    """
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    return (scored.withColumn("part", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations(documents: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The best phrases of two to five words of each language.

    Texts are cut into pieces at punctuation and line ends; phrases lie within a
    piece. Null texts are empty, a null language is ``und``, repeated rows count
    as often as they occur, and an empty table gives no phrases.
    """
    texts = spread(documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text")))
    edges = graph_edges(texts, frequent_cells(texts, least))
    return best_phrases(scored_phrases(stored(phrase_counts(edges, least), "phrases")), most)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of each language over all documents."""
    return collocations(table(spark, folder, "documents"))

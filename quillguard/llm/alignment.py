"""How two tokenizers cut the same texts, and which of their tokens belong together.

Two models with different vocabularies can share what they learn only if their
tokens are matched. Tokens of the one and the other are linked when they cover
a common byte; byte offsets where tokens of both end cut a text into groups.
A pair of tokens that is linked in many documents is a likely translation.

Both tokenizers cut before a space that follows a visible character, so every
text is cut there first, and equal pieces of a chunk of documents are aligned
once, as Arrow tables: token lists are flattened, token ends are cumulative
byte lengths, and a join on piece and end finds where both end. Chunks count
their pairs themselves; Spark adds up the counts and returns to every chunk the
counts of its own pairs, so no task holds the pairs of the whole corpus.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.llm.common import stored, table
from quillguard.llm.tokens import vocabulary_path
from quillguard.session import spread

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Characters of text aligned together; a longer document is a chunk of its own.
CHUNK_CHARS = 4_000_000

# Pieces given to a tokenizer at once; its own results are larger than the ids.
ENCODED_TOGETHER = 4096
_IDS = pa.list_(pa.int32())

# Unicode white space. A space after a visible character starts a piece, unless only spaces follow.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN_OF_WHITE = re.compile(f"[{_WHITE}](?: |\\Z)")
_PIECE_START = re.compile(f"(?<=[^{_WHITE}])(?= )(?! *\\Z)")

CHUNK_SCHEMA = "chunk long, pairs array<long>, holders array<long>, documents binary, pieces binary"
RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups_sha256 string")


class Encoder(NamedTuple):
    """A tokenizer: ids of texts that start with a space, and the bytes of every id."""

    encode: Callable[[list[str]], pa.Array]
    tokens: pa.Array


@functools.cache
def byte_encoder(path: str) -> Encoder:
    """A byte-level vocabulary of the tokenizers library; special tokens in a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Visible Latin-1 characters stand for their own byte, the characters from 256 on for the other bytes in order.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(other)}
    tokens = [bytes(byte[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]

    def encode(texts: list[str]) -> pa.Array:
        return pa.concat_arrays([pa.array(
            [e.ids for e in tokenizer.encode_batch_fast(list(some), add_special_tokens=False)], _IDS)
            for some in itertools.batched(texts, ENCODED_TOGETHER)])

    return Encoder(encode, pa.array(tokens, pa.binary()))


@functools.cache
def piece_encoder(path: str) -> Encoder:
    """A sentencepiece vocabulary that puts a space before each text and falls back to bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]

    def encode(texts: list[str]) -> pa.Array:
        return pa.concat_arrays([pa.array(model.encode([t[1:] for t in some], num_threads=1), _IDS)
                                 for some in itertools.batched(texts, ENCODED_TOGETHER)])

    return Encoder(encode, pa.array(tokens, pa.binary()))


def split_pieces(text: str) -> list[str]:
    """The pieces of a space and ``text``; each starts with a space, and no token reaches into two."""
    if not text:
        return []
    spaced = " " + text
    if _RUN_OF_WHITE.search(spaced):
        return _PIECE_START.split(spaced)
    return [" " + word for word in text.split(" ")]


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def token_ends(pieces: list[str], encoder: Encoder) -> tuple[pa.Table, np.ndarray]:
    """One row per token, with its piece and end as one key; and which pieces the tokens spell exactly."""
    ids = encoder.encode(pieces) if pieces else pa.array([], _IDS)
    flat, piece = ids.flatten(), pc.list_parent_indices(ids).cast(pa.int64())
    spelled = encoder.tokens.take(flat)
    exact = pc.equal(pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spelled), b""), pa.array(pieces).cast(pa.binary()))
    total = pc.cumulative_sum(pc.binary_length(spelled).cast(pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets[:-1])
    key = pc.add(pc.shift_left(piece, 32), pc.subtract(total, before.take(piece)))
    return pa.table({"key": key, "piece": piece, "id": flat}), exact.to_numpy(zero_copy_only=False)


class Aligned(NamedTuple):
    """For every piece: its tokens on both sides, groups, the groups as text, links, and whether both sides spell it."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    links: pa.ListArray
    exact: np.ndarray


def align_pieces(pieces: list[str], a: Encoder, b: Encoder) -> Aligned:
    """Groups and links of pieces; a link is the first id times the second vocabulary's size, plus the second id."""
    (left, exact_a), (right, exact_b) = token_ends(pieces, a), token_ends(pieces, b)
    exact = exact_a & exact_b
    left, right = (side.filter(pa.array(exact).take(side["piece"])) for side in (left, right))
    # Every distinct end closes one stretch of bytes, which lies in one token of each side: the next to end.
    ends = (left.select(["key", "id"]).join(right.select(["key", "id"]), "key", join_type="full outer", right_suffix="_b",
                                            use_threads=False).sort_by("key").combine_chunks())
    both = ends.filter(pc.and_(pc.is_valid(ends["id"]), pc.is_valid(ends["id_b"])))["key"]
    pair = pc.add(pc.multiply(pc.fill_null_backward(ends["id"]).cast(pa.int64()), len(b.tokens)),
                  pc.fill_null_backward(ends["id_b"]).cast(pa.int64()))
    count = len(pieces)

    def per_piece(keys: pa.ChunkedArray) -> np.ndarray:
        return np.bincount(keys.to_numpy() >> 32, minlength=count)

    def in_groups(side: pa.Table) -> pa.Array:
        last = np.flatnonzero(pc.is_in(side["key"], value_set=both).to_numpy()) + 1
        return pc.binary_join(_lists(last, side["id"].combine_chunks().cast(pa.string())), ",")

    n_groups = per_piece(both)
    groups = pc.binary_join_element_wise(in_groups(left), in_groups(right), "|")
    return Aligned(per_piece(left["key"]), per_piece(right["key"]), n_groups,
                   pc.binary_join(_lists(np.cumsum(n_groups), groups), ";").to_pylist(),
                   _lists(np.cumsum(per_piece(ends["key"])), pair.combine_chunks()), exact)


def _packed(columns: dict) -> bytes:
    """An Arrow table as compressed bytes."""
    content, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, content.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(content)
    return sink.getvalue().to_pybytes()


def _unpacked(content: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(content.as_buffer()).read_all()


def align_chunk(doc_ids: list[int], texts: list[str], a: Encoder, b: Encoder) -> tuple[pa.Array, pa.Array, bytes, bytes]:
    """The distinct pairs of a chunk, how many of its documents hold each, its documents and its pieces."""
    cut = [split_pieces(text) for text in texts]
    found = pa.array(itertools.chain.from_iterable(cut), pa.string()).dictionary_encode()
    piece, doc = found.indices.to_numpy(), np.repeat(np.arange(len(cut)), [len(c) for c in cut])
    aligned = align_pieces(found.dictionary.to_pylist(), a, b)
    unfit = np.zeros(len(cut), bool)
    unfit[doc[~aligned.exact[piece]]] = True
    piece, doc = piece[~unfit[doc]], doc[~unfit[doc]]
    offsets = np.searchsorted(doc, np.arange(len(cut) + 1))
    links = aligned.links.flatten().dictionary_encode()
    links_of = pa.ListArray.from_arrays(aligned.links.offsets, links.indices)
    n_links = pc.list_value_length(aligned.links).to_numpy()

    once = pa.table({"doc": doc, "piece": piece}).group_by(["doc", "piece"], use_threads=False).aggregate([])
    linked = links_of.take(once["piece"].combine_chunks())
    held = (pa.table({"doc": once["doc"].take(pc.list_parent_indices(linked)), "pair": linked.flatten()})
            .group_by(["doc", "pair"], use_threads=False).aggregate([]))
    holders = np.bincount(held["pair"].to_numpy(), minlength=len(links.dictionary))

    digests = [hashlib.sha256(";".join([aligned.groups[p] for p in piece[i:j]]).encode()).hexdigest() if j > i else ""
               for i, j in itertools.pairwise(offsets)]

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc, values[piece], len(cut)).astype(np.int64)

    documents = _packed({"doc_id": pa.array(doc_ids, pa.int64()), "n_a": total(aligned.n_a), "n_b": total(aligned.n_b),
                         "n_groups": total(aligned.n_groups), "n_links": total(n_links), "groups_sha256": digests,
                         "pieces": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(piece))})
    return links.dictionary, pa.array(holders, pa.int64()), documents, _packed({"links": links_of})


def aligned_chunks(documents: DataFrame, path_a: str, path_b: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Chunks of aligned documents, each with the pairs that it holds."""
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, chunk = byte_encoder(path_a), piece_encoder(path_b), TaskContext.get().partitionId() << 32

        def finished(doc_ids: list[int], texts: list[str]) -> pa.RecordBatch:
            values = align_chunk(doc_ids, texts, a, b)
            return pa.RecordBatch.from_arrays(
                [pa.array([v], kind) for v, kind in zip((chunk, *values), (
                    pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()))],
                ["chunk", "pairs", "holders", "documents", "pieces"])

        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                if texts and size + len(text) > chunk_chars:
                    yield finished(doc_ids, texts)
                    doc_ids, texts, size, chunk = [], [], 0, chunk + 1
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield finished(doc_ids, texts)

    return spread(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).mapInArrow(align, CHUNK_SCHEMA)


def _with_counts(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """The chunk's documents with the counts of their links added up."""
    documents, pieces = _unpacked(chunk["documents"][0]), _unpacked(chunk["pieces"][0])
    links, of = pieces["links"].combine_chunks(), documents["pieces"].combine_chunks()
    place = counts["place"].to_numpy()

    def summed(values: np.ndarray) -> pa.Array:
        per_pair = np.zeros(len(place), np.int64)
        per_pair[place] = values
        upto = np.concatenate([[0], np.cumsum(per_pair[links.flatten().to_numpy()])])
        per_piece = np.diff(upto[links.offsets.to_numpy()])
        upto = np.concatenate([[0], np.cumsum(per_piece[of.flatten().to_numpy()])])
        return pa.array(np.diff(upto[of.offsets.to_numpy()]))

    best = summed(counts["best"].to_numpy().astype(np.int64))
    return (documents.drop_columns(["pieces"]).append_column("n_best", best)
            .append_column("count_sum", summed(counts["count"].to_numpy()))
            .select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]))


def pair_counts(chunks: DataFrame, size_b: int) -> DataFrame:
    """For every linked pair, how many documents hold it and whether no other pair of its first id has more."""
    totals = (chunks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("held"))
              .groupBy(F.col("held.pairs").alias("pair")).agg(F.sum("held.holders").alias("count")))
    totals = stored(totals.withColumn("a", F.floor(F.col("pair") / size_b)), "pairs")
    most = totals.groupBy("a").agg(F.max("count").alias("most"))
    return totals.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokens(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Groups, links and the corpus-wide counts of the links of every document.

    ``path_a`` names a byte-level vocabulary, ``path_b`` one of pieces; both must
    be readable on every executor. A null or empty text has no tokens, nor has one
    that either side cannot spell again, such as one with U+2581. Repeated rows are
    documents of their own; an empty table gives no rows.
    """
    chunks = stored(aligned_chunks(documents, path_a, path_b), "chunks")
    counts = pair_counts(chunks, len(piece_encoder(path_b).tokens))
    own = (chunks.select("chunk", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
           .select(F.col("chunk").alias("holder"), "place", "count", "best"))
    return (chunks.select("chunk", "documents", "pieces").groupBy("chunk").cogroup(own.groupBy("holder"))
            .applyInArrow(_with_counts, RESULT_SCHEMA))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents under a byte-level and a piece vocabulary."""
    return align_tokens(table(spark, folder, "documents"), vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY))

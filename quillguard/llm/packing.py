"""Packing token ids into fixed windows by best fit, longest pieces first.

Documents are tokenised where they lie. A document longer than a window is cut
into full windows, and what is left of it is packed with the rest of the other
documents: a segment tree over remaining capacities finds the tightest open
window for each piece. Pieces are dealt at random to groups of bounded size,
each packed by one task, so the number of tasks follows the data and a group's
padding is spread over thousands of windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.llm.common import stored, table
from quillguard.llm.tokens import WordIds, compiled, split_words, vocabulary_path

WINDOW = 2048
END_ID = 1
PIECES_PER_GROUP = 50_000

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, piece long, ids binary"
PIECE_FIELDS = pa.schema([*((name, pa.int64()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "piece")), ("ids", pa.binary())])


def cut_documents(documents: DataFrame, path: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document's ids, which end with id 1.

    A null text is empty: its only id is the last. With ``with_ids`` the
    pieces carry their ids as little-endian 32-bit numbers.
    """
    end, width = END_ID.to_bytes(4, "little"), 4 * window

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, piece = compiled(WordIds, path), TaskContext.get().partitionId() << 36
        for batch in filter(len, batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = b"".join(known.of(split_words(text.as_py()))) + end
                for at in range(0, len(ids), width):
                    part = ids[at:at + width]
                    rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4, piece,
                                 part if with_ids else None))
                    piece += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind.type) for values, kind in zip(zip(*rows), PIECE_FIELDS)], schema=PIECE_FIELDS)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECE_SCHEMA)


class OpenWindows:
    """Windows by remaining capacity, under a segment tree that tells which capacities occur."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.occurs = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, capacity: int, number: int) -> None:
        self.windows[capacity].append(number)
        node = self.leaves + capacity
        while node and not self.occurs[node]:
            self.occurs[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the open window with the least capacity of at least ``length``."""
        node = self.leaves + length
        while not self.occurs[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.occurs[2 * node])
        capacity = node - self.leaves
        number = self.windows[capacity].pop()
        if not self.windows[capacity]:
            while node and not (node < self.leaves and (self.occurs[2 * node] or self.occurs[2 * node + 1])):
                self.occurs[node] = 0
                node >>= 1
        return capacity, number


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The window number and offset of each piece; no piece is longer than a window."""
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, opened = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, opened = (window, opened), opened + 1
        capacity, numbers[i] = found
        offsets[i] = window - capacity
        if capacity > length:
            tree.put(capacity - length, int(numbers[i]))
    return numbers, offsets


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces."""
    groups = 1 + pieces.count() // PIECES_PER_GROUP

    def place(group: pd.DataFrame) -> pd.DataFrame:
        numbers, offsets = best_fit_decreasing(group["length"].to_numpy(), window)
        return pd.DataFrame({"piece": group["piece"], "offset": offsets,
                             "sequence_id": numbers * groups + group["group"].to_numpy()})

    placed = (pieces.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group"))
              .groupBy("group").applyInPandas(place, "piece long, offset long, sequence_id long"))
    return pieces.join(placed, "piece")


def sequences(packed: DataFrame, window: int = WINDOW) -> DataFrame:
    """The packed ids, one row per sequence, padded with id 0 to the window."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id", "start", "length")))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.rpad(ids, F.lit(4 * window), F.lit(b"\0")).alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("documents"))


def pack_documents(documents: DataFrame, path: str) -> DataFrame:
    """Where every piece of every document lies.

    Each id of a document lies in exactly one piece. Repeated rows are packed
    as often as they occur; an empty table gives no pieces.
    """
    pieces = stored(cut_documents(documents, path).drop("ids"), "pieces")
    return pack(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary_path())


def packed_sequences(documents: DataFrame, path: str) -> DataFrame:
    """Training sequences with their ids and the documents that they hold."""
    return sequences(pack(stored(cut_documents(documents, path, with_ids=True), "pieces")))

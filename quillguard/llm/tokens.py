"""Token counts by a transducer over words, for vocabularies that drop white space.

A byte-pair encoder that removes white space tokenises the text between two
blanks on its own. Counting tokens is then the work of a deterministic
transducer: it reads a text word by word and every transition emits that
word's token count. Transitions are compiled from the vocabulary when a word
is first met, and kept.

A long text is read in chunks that know nothing of each other. A chunk's state
map says what it does from any state: it ends the word it starts in with
``head``, emits ``count`` tokens, and stops inside ``tail``. State maps compose
associatively, so a text's chunks combine pairwise in any grouping.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.llm.common import table

VOCABULARY = "word_bpe_49k.json"
CHUNK_CHARS = 1 << 16

# Compiled transitions kept by a worker, and the longest word that is kept.
MOST_WORDS = 1_500_000
LONGEST_WORD = 64

_BLANKS = str.maketrans(dict.fromkeys("\t\n\r", " "))


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, compiled on first use.

    The end of a sentence and capital letters are transitions of their own, so
    that the vocabulary is asked once for "word", "Word" and "word.".
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    @staticmethod
    def value(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes | int:
        lower = word.lower() if word.isascii() else word
        if "<" in word:  # may hold a special token, which is looked for before case is dropped
            found = self.value(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif lower != word:
            found = self[lower]
        elif word[-1:] in (".", ",") and word[-2:-1].isascii() and word[-2:-1].isalnum():
            # Other letters may end in a mark that goes with the full stop.
            found = self[word[:-1]] + self[word[-1]]
        else:
            found = self.value(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = found
        return found

    def of(self, words: list[str]) -> Iterator:
        """The values of ``words``, in order."""
        return map(self.__getitem__, words)


class WordCounts(WordIds):
    """Token counts of words: the numbers that the transitions emit."""

    @staticmethod
    def value(ids: list[int]) -> int:
        return len(ids)


@functools.cache
def compiled(kind: type[WordIds], path: str) -> WordIds:
    """The transitions of a vocabulary, kept by a Python worker for all its tasks."""
    return kind(path)


def split_words(text: str) -> list[str]:
    """The text between blanks; some of it may be empty."""
    return text.translate(_BLANKS).split(" ") if "\t" in text or "\r" in text else text.replace("\n", " ").split(" ")


class StateMap(NamedTuple):
    """What a chunk does: ``tail`` is None while no blank has ended the first word."""

    head: str
    count: int
    tail: str | None


def chunk_map(chunk: str, counts: WordCounts) -> StateMap:
    words = split_words(chunk)
    if len(words) == 1:
        return StateMap(chunk, 0, None)
    return StateMap(words[0], sum(counts.of(words[1:-1])), words[-1])


def compose(a: StateMap, b: StateMap, counts: WordCounts) -> StateMap:
    """The map of chunk ``a`` followed by chunk ``b``."""
    if a.tail is None:
        return StateMap(a.head + b.head, b.count, b.tail)
    if b.tail is None:
        return StateMap(a.head, a.count, a.tail + b.head)
    return StateMap(a.head, a.count + sum(counts.of([a.tail + b.head])) + b.count, b.tail)


def count_tokens(text: str, counts: WordCounts, chunk_chars: int = CHUNK_CHARS) -> int:
    if len(text) <= chunk_chars:
        return sum(counts.of(split_words(text)))
    maps = [chunk_map(text[i:i + chunk_chars], counts) for i in range(0, len(text), chunk_chars)]
    while len(maps) > 1:
        pairs = [compose(a, b, counts) for a, b in zip(maps[::2], maps[1::2])]
        maps = pairs + maps[2 * len(pairs):]
    return maps[0].count + sum(counts.of([maps[0].head, maps[0].tail or ""]))


def token_counts(documents: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it is over ``limit`` tokens.

    A null text counts as empty: no bytes, no tokens. Rows are independent, so
    repeated rows give repeated results; no data is shuffled. ``path`` names a
    vocabulary that drops white space and must be readable on every executor.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = compiled(WordCounts, path)
        for batch in batches:
            tokens = pa.array([count_tokens(t.as_py(), counts) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], tokens],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    slim = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return (slim.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(table(spark, folder, "documents"), vocabulary_path())

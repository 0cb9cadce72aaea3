"""Token alignment against a plain version that encodes whole texts and compares byte ranges."""

import base64
import bisect
import hashlib
import os
from collections import Counter

import pytest
import tiktoken

from quillguard.llm import alignment
from quillguard.llm.tokens import vocabulary_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made-up texts: white space of many kinds, special tokens as text, and a character that no piece spells.
TEXTS = [None, "", " ", "  two  spaces \n and\n\n  lines \t tabs  ", "don't stop, really.", "<|endoftext|> and </s> <0x41>",
         "no▁way", "Ünïcode 😀 हिन्दी 中文 text\r\nend;\r x", "same words, same words", "same words, same words",
         "trailing \n", "\xa0 odd  　space", "x" * 3000, "a b" * 500]


def plain(rows, path):
    """doc_id to (n_a, n_b, n_groups, n_links, n_best, count_sum, digest)."""
    a = tiktoken.Encoding("a", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(t): int(i) for t, i in map(bytes.split, open(path("byte_bpe_50k.tiktoken"), "rb"))})
    b = alignment.piece_encoder(path("piece_bpe_32k.model"))
    spelled_b = b.tokens.to_pylist()
    found, held = {}, Counter()
    for doc_id, text in rows:
        want = (" " + text).encode() if text else b""
        ids_a = a.encode_ordinary(" " + text) if text else []
        ids_b = b.encode([" " + text])[0].as_py() if text else []
        if b"".join(spelled_b[i] for i in ids_b) != want:
            ids_a = ids_b = []
        spans = []
        for ids, size in ((ids_a, lambda i: len(a.decode_single_token_bytes(i))), (ids_b, lambda i: len(spelled_b[i]))):
            at, side = 0, []
            for i in ids:
                side.append((at, at := at + size(i), i))
            spans.append(side)
        links, start = [], 0
        for low, high, i in spans[0]:
            while start < len(spans[1]) and spans[1][start][1] <= low:
                start += 1
            at = start
            while at < len(spans[1]) and spans[1][at][0] < high:
                links.append((i, spans[1][at][2]))
                at += 1
        shared = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        sides = [[[] for _ in shared] for _ in spans]
        for side, parts in zip(spans, sides):
            for _, end, i in side:
                parts[bisect.bisect_left(shared, end)].append(str(i))
        groups = ["|".join(map(",".join, both)) for both in zip(*sides)]
        held.update(set(links))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found[doc_id] = (len(ids_a), len(ids_b), len(shared), links, digest)
    most = Counter()
    for (i, j), n in held.items():
        most[i] = max(most[i], n)
    return {d: (n_a, n_b, n_groups, len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links), digest)
            for d, (n_a, n_b, n_groups, links, digest) in found.items()}


@pytest.mark.parametrize("chunk_chars", [alignment.CHUNK_CHARS, 40])
def test_alignment_matches_whole_texts(spark, monkeypatch, chunk_chars):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, pair int").repartition(3)
    monkeypatch.setattr(alignment.aligned_chunks, "__defaults__", (chunk_chars,))
    got = alignment.align_tokens(docs, vocabulary_path(alignment.BYTE_VOCABULARY), vocabulary_path(alignment.PIECE_VOCABULARY))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain(rows, vocabulary_path)


def test_documents_of_a_table_align_as_whole_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {r[0]: tuple(r[1:]) for r in alignment.aligned_documents(spark, folder).collect()} == plain(rows, vocabulary_path)


def test_an_empty_table_has_no_alignments(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(empty, vocabulary_path(alignment.BYTE_VOCABULARY),
                                  vocabulary_path(alignment.PIECE_VOCABULARY)).count() == 0

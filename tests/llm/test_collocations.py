"""Collocations against a plain count of all phrases."""

import os
import re
from collections import Counter

import pytest

from quillguard.llm import collocations


def plain(rows, least, most):
    """(lang, rank, phrase, a, l, r, n, score) of the best phrases."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: c for p, c in counts.items() if len(p) > 2 and c >= least}
    covered = {(p[0], *p[i:j]) for p, c in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and c >= frequent[(p[0], *p[i:j])]}
    found = {}
    for p, a in frequent.items():
        if p not in covered:
            cuts = [(counts[p[:k + 1]], counts[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1)]
            score, _, left, right = min((1000 * a * total[p[0]] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1))


# Made-up texts: repeats, overlaps, odd blanks, signs and languages.
TEXTS = [("en", "New York is big. NEW YORK is new, new york!"), ("en", "a a a a a a a a"), (None, "x y z x y z; x\ty  z\nx y"),
         ("de", "Ärger Über Ärger Über É"), ("de", None), (None, ""), ("en", ".,;:!?"), ("und", "x y z"), ("en", "new\x0byork is"),
         ("é", "word"), ("en", "new york is " * 300), ("en", "\x00 \x00 \xa0 \x00 \x00 \xa0")]


@pytest.mark.parametrize("least,most", [(1, 1000), (2, 1000), (3, 2)])
def test_phrases_match_a_plain_count(spark, monkeypatch, least, most):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 60)
    docs = spark.createDataFrame([(a, b, "n") for a, b in TEXTS], "lang string, text string, phrase string").repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, least, most).collect()))
    assert got == plain(TEXTS, least, most)


def test_phrases_of_a_table_match_a_plain_count(spark, data_root):
    path = os.path.join(data_root, "sf0.01/documents.parquet")
    rows = [tuple(r) for r in spark.read.parquet(path).select("lang", "text").collect()]
    got = sorted(map(tuple, collocations.collocations(spark.read.parquet(path), 20, 300).collect()))
    assert got and got == plain(rows, 20, 300)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 30_000_000_000_000_001
    rows = [("en", 0, "", big), ("en", 1, "x", big // 7), ("en", 1, "y", big // 11), ("en", 2, "x y", big // 13)]
    got = collocations.scored_phrases(spark.createDataFrame(rows, "lang string, length int, phrase string, a long")).first()
    assert got.score == 1000 * (big // 13) * big // ((big // 7) * (big // 11))


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

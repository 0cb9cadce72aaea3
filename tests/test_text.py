import unicodedata
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quillguard.functions import text as T

# (input, length, words, ascii ratio, unicode ratio, "!", flag, normalised, tokens)
CASES = [
    ("", 0, 1, 0.0, 0.0, 0, 0, "", []),
    ("You are STUPID!!", 16, 3, 0.4375, 0.4375, 2, 1, "you are stupid", ["you", "are", "stupid"]),
    ("a  b ", 5, 4, 0.0, 0.0, 0, 0, "a b", []),
    ("ÉCOLE 42", 8, 2, 0.5, 0.625, 0, 0, "école", ["école"]),
    ("don't re-do b4", 14, 3, 0.0, 0.0, 0, 0, "dont redo b", ["dont", "redo"]),
    ("stupidity\nstupid", 16, 1, 0.0, 0.0, 0, 1, "stupidity stupid", ["stupidity", "stupid"]),
    ("it’s\u00a0ok", 7, 1, 0.0, 0.0, 0, 0, "it’s ok", ["it", "ok"]),
]


def test_hand_worked_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select(
        "t", T.comment_length("t").alias("n"), T.word_count("t").alias("w"),
        T.uppercase_ratio_ascii("t").alias("a"), T.uppercase_ratio_unicode("t").alias("u"),
        T.exclamation_count("t").alias("e"), T.toxic_word_flag("t").alias("f"),
        T.text_normalize("t").alias("norm"), T.tokenize("t").alias("tok")).collect()
    by_text = {r.t: r for r in got}
    for text, n, w, a, u, e, f, norm, tok in CASES:
        r = by_text[text]
        assert (r.n, r.w, r.e, r.f, r.norm, list(r.tok)) == (n, w, e, f, norm, tok), text
        assert r.a == pytest.approx(a) and r.u == pytest.approx(u), text


def test_null_text_gives_null_features(spark):
    r = spark.createDataFrame([(None,)], "t string").select(
        T.content_id("t").alias("c"), T.comment_length("t").alias("n"), T.word_count("t").alias("w"),
        T.uppercase_ratio_ascii("t").alias("a"), T.exclamation_count("t").alias("e"),
        T.text_normalize("t").alias("norm"), T.tokenize("t").alias("tok")).first()
    assert (r.c, r.n, r.w, r.a, r.e, r.norm) == (None, None, None, None, None, None)
    assert list(r.tok) == []


def test_content_id_is_sha256_of_exact_text(spark):
    import hashlib
    texts = ["Hi", "hi", "a ", "é"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", T.content_id("t").alias("c")).collect()
    for r in rows:
        assert r.c == hashlib.sha256(r.t.encode("utf-8")).hexdigest()


def _py_normalize(text: str) -> str:
    """Decide character by character: white space ends a word, punctuation and digits vanish."""
    words = [""]
    for char in text.lower():
        if char.isspace():
            words.append("")
        elif unicodedata.category(char) != "Nd" and not (char.isascii() and unicodedata.category(char)[0] in "PS"):
            words[-1] += char
    return " ".join(filter(None, words))


# Letters, digits, punctuation, symbols and white space of several scripts;
# Greek final sigma and dotted capital I are left out, as their lower case
# depends on context in a way both engines handle alike but that is hard to
# enumerate here.
ALPHABET = st.sampled_from(list("aZé9٣ !?'-_.,\t\n   xyzÉÇßЖжق中😀Ⅻ²"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=15))
def test_normalize_and_tokens_agree_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", T.text_normalize("t").alias("n"), T.tokenize("t").alias("k"),
                     T.uppercase_ratio_unicode("t").alias("u")).collect()
    for r in rows:
        expected = _py_normalize(r.t)
        assert r.n == expected
        assert list(r.k) == re.findall(r"(?u)\b\w\w+\b", expected)
        upper = sum(1 for ch in r.t if ch.isupper())
        assert r.u == pytest.approx(upper / max(len(r.t), 1))
        assert _py_normalize(expected) == expected


def test_term_frequencies_count_each_distinct_term(spark):
    df = spark.createDataFrame([(["b", "a", "b", "c", "b"],), ([],)], "tokens array<string>")
    out = T.with_term_frequencies(df, F.col("tokens"), "tc").collect()
    assert [(x.term, x.tf) for x in out[0].tc] == [("a", 1), ("b", 3), ("c", 1)]
    assert list(out[1].tc) == []


def test_short_ids_are_eight_hex_digits(spark):
    rows = spark.range(2000).select(T.short_id(7).alias("s")).collect()
    assert all(re.fullmatch(r"[0-9a-f]{8}", r.s) for r in rows)
    keyed = spark.range(5).select(T.short_id(key=F.col("id")).alias("s")).collect()
    again = spark.range(5).select(T.short_id(key=F.col("id")).alias("s")).collect()
    assert keyed == again


def test_event_time_text_drops_the_fraction(spark):
    df = spark.sql("SELECT TIMESTAMP '2026-03-01 02:38:46.999' AS ts")
    r = df.select(T.event_time_text("ts").alias("x"), T.parse_event_time(T.event_time_text("ts")).alias("y")).first()
    assert r.x == "2026-03-01 02:38:46"
    assert str(r.y) == "2026-03-01 02:38:46"

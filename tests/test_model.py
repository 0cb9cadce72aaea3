import itertools
import unicodedata
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quillguard.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes


def test_three_document_model(spark):
    train = spark.createDataFrame([("good good day", 0), ("good night", 0), ("bad day", 1)],
                                  "comment_text string, label int")
    model = fit_naive_bayes(train)
    idf = {r.term: r.idf for r in model.vocabulary().collect()}
    assert idf["good"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["night"] == pytest.approx(1.693147, abs=1e-6)
    q = spark.createDataFrame([("bad",), ("bad unseen",), ("",), ("unseen",), (None,)], "comment_text string")
    got = {r.comment_text: (r.probability, r.prediction) for r in model.score(q, "comment_text").collect()}
    assert got["bad"][0] == pytest.approx(0.528531, abs=1e-6) and got["bad"][1] == 1
    assert got["bad unseen"][0] == pytest.approx(0.528531, abs=1e-6)
    for t in ("", "unseen", None):
        assert got[t][0] == pytest.approx(1 / 3) and got[t][1] == 0


def _py_tokens(text):
    """Runs of two or more letters or numbers, once ASCII punctuation and digits are gone."""
    left = (c for c in text.lower()
            if unicodedata.category(c) != "Nd" and not (c.isascii() and unicodedata.category(c)[0] in "PS"))
    runs = ("".join(run) for is_word, run in itertools.groupby(left, str.isalnum) if is_word)
    return [run for run in runs if len(run) > 1]


def _py_fit(docs):
    """Brute-force TF-IDF + multinomial Naive Bayes on (text, label) pairs."""
    n = len(docs)
    counts = [Counter(_py_tokens(t)) for t, _ in docs]
    df = Counter(term for c in counts for term in c)
    idf = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in df.items()}
    sums = {0: Counter(), 1: Counter()}
    for c, (_, y) in zip(counts, docs):
        norm = math.sqrt(sum((tf * idf[t]) ** 2 for t, tf in c.items()))
        for t, tf in c.items():
            sums[y][t] += tf * idf[t] / norm
    v = len(idf)
    lp = {y: {t: math.log((sums[y][t] + 1) / (sum(sums[y].values()) + v)) for t in idf} for y in (0, 1)}
    n1 = sum(y for _, y in docs)

    def score(text):
        c = {t: tf for t, tf in Counter(_py_tokens(text or "")).items() if t in idf}
        z = math.log(n1 / (n - n1))
        if c:
            norm = math.sqrt(sum((tf * idf[t]) ** 2 for t, tf in c.items()))
            z += sum(tf * idf[t] / norm * (lp[1][t] - lp[0][t]) for t, tf in c.items())
        return 1 / (1 + math.exp(-z))

    return idf, lp, score


# Made-up comments with repeated words, punctuation, digits, non-ASCII text,
# an empty text and a text with no term.
DOCS = [("You are STUPID, stupid!!", 1), ("what a lovely day", 0), ("lovely lovely weather 2day", 0),
        ("idiots everywhere... IDIOTS", 1), ("", 0), ("a b c", 0), ("école très jolie", 0),
        ("stupid idiots and stupid people", 1), ("people say the weather is lovely", 0),
        ("don't re-do b4 it's done", 0), ("ΣΟΦΙΑ σοφία", 0), ("the idiots are back", 1)]


def test_model_matches_brute_force(spark):
    train = spark.createDataFrame(DOCS, "comment_text string, label int")
    model = fit_naive_bayes(train)
    idf, lp, score = _py_fit(DOCS)
    terms = {r.term: r for r in model.terms.collect()}
    assert set(terms) == set(idf)
    for t, r in terms.items():
        assert r.idf == pytest.approx(idf[t], abs=1e-9)
        assert r.log_prob_0 == pytest.approx(lp[0][t], abs=1e-9)
        assert r.log_prob_1 == pytest.approx(lp[1][t], abs=1e-9)
    queries = ["stupid weather", "lovely day", "nothing known here", "", "IDIOTS!!! lovely"]
    q = spark.createDataFrame([(t,) for t in queries], "comment_text string")
    for r in model.score(q, "comment_text").collect():
        assert r.probability == pytest.approx(score(r.comment_text), abs=1e-9)
        assert r.prediction == int(r.probability > 0.5)


def test_saved_model_scores_the_same_and_survives_repartitioning(spark, scratch):
    train = spark.createDataFrame(DOCS, "comment_text string, label int")
    model = fit_naive_bayes(train)
    model.save(f"{scratch}/m")
    loaded = NaiveBayesModel.load(spark, f"{scratch}/m")
    q = spark.createDataFrame([(t,) for t, _ in DOCS], "comment_text string")
    a = {r.comment_text: r.probability for r in model.score(q, "comment_text").collect()}
    b = {r.comment_text: r.probability for r in loaded.score(q.repartition(5), "comment_text").collect()}
    assert a == pytest.approx(b)
    shuffled = fit_naive_bayes(train.repartition(7, "label"))
    c = {r.comment_text: r.probability for r in shuffled.score(q, "comment_text").collect()}
    assert a == pytest.approx(c)


def test_broadcast_and_salted_joins_agree(spark):
    from quillguard.operators.joins import lookup_join
    big = spark.range(2000).select((F.col("id") % 5).alias("k"), F.col("id").alias("v"))
    small = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"),
                                  (F.col("id") == 0).alias("is_hot"))
    plain = sorted(lookup_join(big, small, "k").collect())
    salted = sorted(lookup_join(big, small, "k", hot=F.col("is_hot"), salt_source=F.col("v"),
                                broadcast_rows=1, salts=8).drop("is_hot").collect())
    assert sorted((r.k, r.v, r.w) for r in plain) == sorted((r.k, r.v, r.w) for r in salted)
    assert len(salted) == 2000
    long_keys = lookup_join(big, small, "k", hot=F.col("is_hot"), salt_source=F.col("v"), broadcast_key_bytes=4, salts=8)
    assert sorted((r.k, r.v, r.w) for r in long_keys.collect()) == sorted((r.k, r.v, r.w) for r in plain)


def test_ml_estimator_wraps_the_model(spark):
    from quillguard.operators.pipeline import NaiveBayesTextClassifier, TextNormalizer
    train = spark.createDataFrame(DOCS, "comment_text string, label int")
    fitted = NaiveBayesTextClassifier().fit(train)
    _, _, score = _py_fit(DOCS)
    for r in fitted.transform(train.select("comment_text")).collect():
        assert r.probability == pytest.approx(score(r.comment_text), abs=1e-9)
    norm = TextNormalizer().transform(spark.createDataFrame([("Don't  STOP 42!",)], "comment_text string")).first()
    assert norm.normalized == "dont stop"

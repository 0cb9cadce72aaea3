"""TF-IDF weighting and multinomial Naive Bayes as joins and aggregations.

The document-term matrix is a long table (document key, term, count). The
fitted model is a table with one row per vocabulary term, so its size never
has to fit in the driver or in one task:

    idf(t)     = ln((1 + N) / (1 + df(t))) + 1
    w(d, t)    = tf(d, t) * idf(t) / sqrt(sum over known u of (tf(d, u) * idf(u))^2)
    S(c, t)    = sum of w(d, t) over training documents of class c
    theta(c,t) = (S(c, t) + 1) / (sum over u of S(c, u) + V)
    z(d)       = ln(N1 / N0) + sum over t of w(d, t) * ln(theta(1, t) / theta(0, t))
    P(toxic)   = 1 / (1 + exp(-z)); prediction = 1 if z > 0

A document without a known term scores the prior N1 / N and is kept.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillguard.functions import text as T
from quillguard.functions.keys import row_key
from quillguard.operators.joins import lookup_join
from quillguard.session import cut_lineage

KEY = "_doc"

# A term found in more than this share of training documents is "hot": when
# the model is too large to broadcast, its join rows are salted.
HOT_TERM_SHARE = 0.001


def document_terms(docs: DataFrame, key: str, text: Column, carry: list[str] | None = None,
                   normalized: bool = False) -> DataFrame:
    """(key, *carry, term, tf): one row per document and distinct term.

    Documents are partitioned by key before they are split into terms, so later
    steps per document move no terms. ``normalized`` says the text is already
    normalised.
    """
    tokens = T.tokenize_normalized(F.col("_text")) if normalized else T.tokenize(F.col("_text"))
    narrow = docs.select(key, *(carry or []), text.alias("_text")).repartition(key)
    base = narrow.select(key, *(carry or []), tokens.alias("_tokens"))
    counted = T.with_term_frequencies(base, F.col("_tokens"), "_tc")
    # explode_outer: a plain explode makes the optimizer infer a size filter
    # that copies the term-count expression back into the scan.
    exploded = counted.select(key, *(carry or []), F.explode_outer("_tc").alias("_t"))
    return (exploded.filter(F.col("_t").isNotNull())
            .select(key, *(carry or []), F.col("_t.term").alias("term"), F.col("_t.tf").alias("tf")))


def fit_vocabulary(doc_terms: DataFrame, n_docs: int) -> DataFrame:
    """(term, doc_freq, idf) over every term found in a document.

    Partial aggregation counts each term per task before the shuffle, so a
    term found in most documents costs one row per task.
    """
    return (doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
            .withColumn("idf", F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("doc_freq"))) + 1.0))


def _hot(n_docs: int) -> Column:
    return F.col("doc_freq") > F.lit(max(1, int(n_docs * HOT_TERM_SHARE)))


def weigh_terms(doc_terms: DataFrame, vocabulary: DataFrame, key: str, n_docs: int,
                vocab_rows: int | None = None, carry: list[str] | None = None) -> DataFrame:
    """Add ``weight``: tf * idf, L2-normalised per document; unknown terms dropped.

    The norm is a window over the document's own rows. ``carry`` names further
    vocabulary columns to add.
    """
    joined = lookup_join(doc_terms, vocabulary.select("term", "doc_freq", "idf", *(carry or [])), "term",
                         hot=_hot(n_docs), salt_source=F.col(key), lookup_rows=vocab_rows)
    x = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(x * x).over(Window.partitionBy(key)))
    return joined.withColumn("weight", x / norm)


@dataclass
class NaiveBayesModel:
    """A fitted TF-IDF + multinomial Naive Bayes model.

    ``terms`` has one row per vocabulary term: term, doc_freq, idf,
    weight_sum_0, weight_sum_1, log_prob_0, log_prob_1.
    """

    terms: DataFrame
    n_docs: int
    n0: int
    n1: int
    vocab_size: int
    normalize_text: bool = True

    @property
    def log_prior_ratio(self) -> float:
        if self.n1 == 0:
            return -math.inf
        if self.n0 == 0:
            return math.inf
        return math.log(self.n1 / self.n0)

    def classes(self) -> DataFrame:
        spark = self.terms.sparkSession
        rows = [(0, self.n0, self.n0 / self.n_docs if self.n_docs else None),
                (1, self.n1, self.n1 / self.n_docs if self.n_docs else None)]
        return spark.createDataFrame(rows, "label int, row_count bigint, prior double")

    def vocabulary(self) -> DataFrame:
        return self.terms.select("term", "doc_freq", "idf")

    def class_terms(self) -> DataFrame:
        """One row per label and term: label, term, weight_sum, log_prob."""
        cells = F.array(
            F.struct(F.lit(0).alias("label"), F.col("weight_sum_0").alias("weight_sum"), F.col("log_prob_0").alias("log_prob")),
            F.struct(F.lit(1).alias("label"), F.col("weight_sum_1").alias("weight_sum"), F.col("log_prob_1").alias("log_prob")),
        )
        return self.terms.select("term", F.explode(cells).alias("c")).select(
            F.col("c.label").alias("label"), "term", F.col("c.weight_sum").alias("weight_sum"),
            F.col("c.log_prob").alias("log_prob"))

    def document_scores(self, doc_terms: DataFrame, key: str) -> DataFrame:
        """(key, _ss, _sl) for documents with at least one known term.

        ``doc_terms`` is (key, term, tf), in partitions by key.
        """
        lookup = self.terms.select("term", "doc_freq", "idf",
                                   (F.col("log_prob_1") - F.col("log_prob_0")).alias("log_ratio"))
        joined = lookup_join(doc_terms.select(key, "term", "tf"), lookup, "term", hot=_hot(self.n_docs),
                             salt_source=F.col(key), lookup_rows=self.vocab_size)
        x = F.col("tf") * F.col("idf")
        return joined.groupBy(key).agg(F.sum(x * x).alias("_ss"), F.sum(x * F.col("log_ratio")).alias("_sl"))

    def attach_scores(self, docs: DataFrame, per_doc: DataFrame, key: str) -> DataFrame:
        """Add z, probability and prediction to ``docs`` from per-document sums.

        A left join, so a document with no known term keeps the prior.
        """
        z = F.lit(self.log_prior_ratio) + F.coalesce(F.col("_sl") / F.sqrt(F.col("_ss")), F.lit(0.0))
        out = docs.join(per_doc, key, "left").withColumn("z", z)
        return (out.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z"))))
                .withColumn("prediction", (F.col("z") > 0).cast("int"))
                .drop("_ss", "_sl"))

    def score(self, docs: DataFrame, text: str | Column, key: str | None = None) -> DataFrame:
        """Add ``z``, ``probability`` and ``prediction`` to every row of ``docs``.

        ``key`` must identify rows uniquely; without it a row hash of all
        columns is used (rows must then be distinct). The rows are read twice,
        once for their terms and once for the columns that the caller uses, so
        store them first if they are costly to compute.
        """
        text_col = F.col(text) if isinstance(text, str) else text
        keyed = docs.withColumn(KEY, F.col(key) if key else _all_columns_key(docs))
        dt = document_terms(keyed, KEY, text_col, normalized=not self.normalize_text)
        return self.attach_scores(keyed, self.document_scores(dt, KEY), KEY).drop(KEY)

    def toxic_terms(self, docs: DataFrame, text: str, key: str, most: int = 5, decimals: int = 9) -> DataFrame:
        """(key, position, term, contribution): the terms that raise each document's score most.

        A contribution is the term's part in the sum behind ``z``, rounded. Ties go
        by term; documents without a raising term have no row.
        """
        ratio = self.terms.withColumn("log_ratio", F.col("log_prob_1") - F.col("log_prob_0"))
        dt = document_terms(docs, key, F.col(text), normalized=not self.normalize_text)
        weighted = weigh_terms(dt, ratio, key, self.n_docs, self.vocab_size, ["log_ratio"])
        raising = (weighted.select(key, "term", F.round(F.col("weight") * F.col("log_ratio"), decimals).alias("contribution"))
                   .filter("contribution > 0"))
        order = Window.partitionBy(key).orderBy(F.desc("contribution"), "term")
        return (raising.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= most)
                .select(key, "position", "term", "contribution"))

    def save(self, path: str) -> None:
        """Write the term table, class table and metadata under ``path``."""
        spark = self.terms.sparkSession
        self.terms.write.mode("errorifexists").parquet(f"{path}/terms")
        self.classes().write.mode("errorifexists").parquet(f"{path}/classes")
        meta = {"n_docs": self.n_docs, "n0": self.n0, "n1": self.n1, "vocab_size": self.vocab_size,
                "normalize_text": self.normalize_text,
                "input_schema": "comment_text string", "output_schema": "label int"}
        spark.createDataFrame([(json.dumps(meta),)], "value string").write.mode("errorifexists").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first().value)
        return NaiveBayesModel(spark.read.parquet(f"{path}/terms"), meta["n_docs"], meta["n0"], meta["n1"],
                               meta["vocab_size"], meta.get("normalize_text", True))


def _all_columns_key(docs: DataFrame) -> Column:
    return row_key(*docs.columns)


def fit_from_terms(doc_terms: DataFrame, n_docs: int, n1: int, key: str = KEY, label: str = "_label",
                   normalize_text: bool = True) -> NaiveBayesModel:
    """Fit from a document-term table (key, label, term, tf) of ``n_docs``
    training documents, ``n1`` of them labelled 1 (token-less ones counted).

    The table is read twice (vocabulary, weights); the caller should persist
    it. Nothing stays cached for the model that is returned.
    """
    vocab = fit_vocabulary(doc_terms, n_docs).persist()
    vocab_rows = vocab.count()
    weighted = weigh_terms(doc_terms, vocab, key, n_docs, vocab_rows)
    sums = weighted.groupBy("term").agg(
        F.max("doc_freq").alias("doc_freq"), F.max("idf").alias("idf"),
        F.coalesce(F.sum(F.when(F.col(label) == 0, F.col("weight"))), F.lit(0.0)).alias("weight_sum_0"),
        F.coalesce(F.sum(F.when(F.col(label) == 1, F.col("weight"))), F.lit(0.0)).alias("weight_sum_1"),
    )
    sums = cut_lineage(sums)
    vocab.unpersist()
    totals = sums.agg(F.coalesce(F.sum("weight_sum_0"), F.lit(0.0)).alias("t0"),
                      F.coalesce(F.sum("weight_sum_1"), F.lit(0.0)).alias("t1")).first()
    v = vocab_rows
    terms = sums.select(
        "term", "doc_freq", "idf", "weight_sum_0", "weight_sum_1",
        F.log((F.col("weight_sum_0") + 1.0) / F.lit(float(totals.t0) + v)).alias("log_prob_0"),
        F.log((F.col("weight_sum_1") + 1.0) / F.lit(float(totals.t1) + v)).alias("log_prob_1"),
    )
    return NaiveBayesModel(terms, n_docs, n_docs - n1, n1, v, normalize_text)


def fit_naive_bayes(train: DataFrame, text: str = "comment_text", label: str = "label",
                    normalize_text: bool = True) -> NaiveBayesModel:
    """Fit the vocabulary, IDF and class-conditional term weights.

    ``train`` rows must be distinct; a row hash keys the documents. Each
    text is tokenised once; the document-term table is cached for the passes
    of the fit and released after it.
    """
    docs = train.select(_all_columns_key(train).alias(KEY), F.col(text).alias("_text"),
                        F.col(label).cast("int").alias("_label")).repartition(KEY).persist()
    counts = docs.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_label"), F.lit(0)).alias("n1")).first()
    dt = document_terms(docs, KEY, F.col("_text"), carry=["_label"], normalized=not normalize_text).persist()
    model = fit_from_terms(dt, int(counts.n), int(counts.n1), KEY, "_label", normalize_text)
    dt.unpersist()
    docs.unpersist()
    return model

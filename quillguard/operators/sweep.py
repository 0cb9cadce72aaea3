"""Many label thresholds fitted and scored in one pass over the documents' terms.

A label threshold decides which training rows are toxic, and with that how the
rows are split and what a model learns. Texts are the same for every threshold,
so their terms are counted once; each aggregation then keeps one column per
threshold. The models equal those of separate fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillguard.functions.keys import row_key
from quillguard.operators import evaluate
from quillguard.operators.joins import lookup_join
from quillguard.operators.naive_bayes import HOT_TERM_SHARE, KEY, NaiveBayesModel, document_terms
from quillguard.operators.prefix import running_totals
from quillguard.operators.training import SCORE, TEXT, SplitError, split_cuts
from quillguard.session import cut_lineage

TRAIN, VALIDATION, TEST = "train", "validation", "test"
PARTS = (TRAIN, VALIDATION, TEST)


def _part(i: int, part: str) -> Column:
    return F.col(f"part_{i}") == F.lit(PARTS.index(part))


def split_by_thresholds(frame: DataFrame, thresholds: list[float], seed: int = 42) -> tuple[DataFrame, list[dict]]:
    """Add ``part_<i>``, the place in ``PARTS`` that each row has under threshold ``i``; and each part's counts by label.

    A row's rank within its label follows from two running totals over the same
    order: all rows so far, and those that reach the threshold.
    """
    frame = cut_lineage(frame)
    toxic = [F.col(SCORE) >= F.lit(t) for t in thresholds]
    found = frame.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(f"n{i}") for i, c in enumerate(toxic)]).first()
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(TEXT)))
    ranked = running_totals(
        frame.withColumn("_digest", digest), range_value=F.conv(F.substring("_digest", 1, 12), 16, 10).cast("double"),
        order=[F.col("_digest"), F.col(SCORE), F.col(TEXT)], rows=found.n,
        sums={"all": F.lit(1)} | {f"toxic{i}": c.cast("int") for i, c in enumerate(toxic)})
    parts, sizes = [], []
    for i, (threshold, reached) in enumerate(zip(thresholds, toxic)):
        counts = {0: found.n - found[f"n{i}"], 1: found[f"n{i}"]}
        for label, n in counts.items():
            if n < 2:
                raise SplitError(f"label {label} has {n} rows at threshold {threshold}; at least 2 are needed to split")
        cuts = {label: split_cuts(n) for label, n in counts.items()}
        rank = F.when(reached, F.col(f"cum_toxic{i}")).otherwise(F.col("cum_all") - F.col(f"cum_toxic{i}"))
        test, validation = (F.when(reached, cuts[1][k]).otherwise(cuts[0][k]) for k in (0, 1))
        parts.append(F.when(rank <= test, PARTS.index(TEST)).when(rank <= validation, PARTS.index(VALIDATION))
                     .otherwise(PARTS.index(TRAIN)).cast("tinyint").alias(f"part_{i}"))
        sizes.append({TEST: {k: c[0] for k, c in cuts.items()}, VALIDATION: {k: c[1] - c[0] for k, c in cuts.items()},
                      TRAIN: {k: counts[k] - c[1] for k, c in cuts.items()}})
    return ranked.select(TEXT, SCORE, *parts), sizes


@dataclass
class ModelTable:
    """Several models as columns of one term table: ``doc_freq_<i>``, ``idf_<i>`` and weight sums ``s_<i>_<label>`` of model ``i``."""

    terms: DataFrame
    rows: int
    vocabulary_sizes: list[int]
    weight_totals: list[tuple[float, float]]
    trained: list[dict]

    def _log_prob(self, i: int, label: int) -> Column:
        return F.log((F.col(f"s_{i}_{label}") + 1.0) / F.lit(self.weight_totals[i][label] + self.vocabulary_sizes[i]))

    def model(self, i: int) -> NaiveBayesModel:
        own = self.terms.filter(F.col(f"doc_freq_{i}") > 0).select(
            "term", F.col(f"doc_freq_{i}").alias("doc_freq"), F.col(f"idf_{i}").alias("idf"),
            *[F.col(f"s_{i}_{c}").alias(f"weight_sum_{c}") for c in (0, 1)], *[self._log_prob(i, c).alias(f"log_prob_{c}") for c in (0, 1)])
        return NaiveBayesModel(own, sum(self.trained[i].values()), self.trained[i][0], self.trained[i][1], self.vocabulary_sizes[i])

    def score(self, docs: DataFrame, doc_terms: DataFrame, key: str, number: str) -> DataFrame:
        """Add ``probability`` and ``prediction`` to every row of ``docs``, by the model whose number the row has.

        ``doc_terms`` has the terms of each (key, number). All models score in one
        pass, so the work grows with the rows and not with the models.
        """
        every = range(len(self.trained))
        lookup = self.terms.select(
            "term", "doc_freq", F.array(*[F.col(f"idf_{i}") for i in every]).alias("_idf"),
            F.array(*[self._log_prob(i, 1) - self._log_prob(i, 0) for i in every]).alias("_ratio"))
        joined = lookup_join(doc_terms.select(key, number, "term", "tf"), lookup, "term", hot=_hot_in_any(self.trained),
                             salt_source=F.col(key), lookup_rows=self.rows)
        # A term that the row's model does not know has no idf there, and adds nothing.
        x = F.col("tf") * F.col("_idf")[F.col(number)]
        sums = joined.groupBy(key, number).agg(F.sum(x * x).alias("_ss"), F.sum(x * F.col("_ratio")[F.col(number)]).alias("_sl"))
        priors = F.array(*[F.lit(self.model(i).log_prior_ratio) for i in every])
        z = priors[F.col(number)] + F.coalesce(F.col("_sl") / F.sqrt("_ss"), F.lit(0.0))
        return (docs.join(sums, [key, number], "left").withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
                .withColumn("prediction", (z > 0).cast("int")).drop("_ss", "_sl"))


def _hot_in_any(trained: list[dict]) -> Column:
    return F.col("doc_freq") > max(1, int(max(sum(t.values()) for t in trained) * HOT_TERM_SHARE))


def fit_together(doc_terms: DataFrame, thresholds: list[float], sizes: list[dict]) -> ModelTable:
    """One model per threshold, fitted on its own train rows, all in one pass.

    ``doc_terms`` has a row per document and term, with the document's score
    and parts.
    """
    every = range(len(thresholds))
    trained = [sizes[i][TRAIN] for i in every]
    vocabulary = doc_terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), *[F.count_if(_part(i, TRAIN)).alias(f"doc_freq_{i}") for i in every])
    vocabulary = cut_lineage(vocabulary.select("*", *[
        F.when(F.col(f"doc_freq_{i}") > 0, F.log((1.0 + sum(trained[i].values())) / (F.lit(1.0) + F.col(f"doc_freq_{i}"))) + 1.0).alias(f"idf_{i}")
        for i in every]))
    found = vocabulary.agg(F.count(F.lit(1)).alias("all"), *[F.count_if(F.col(f"doc_freq_{i}") > 0).alias(f"v{i}") for i in every]).first()
    joined = lookup_join(doc_terms, vocabulary.select("term", "doc_freq", *[f"idf_{i}" for i in every]), "term",
                         hot=_hot_in_any(trained), salt_source=F.col(KEY), lookup_rows=found["all"])
    document = Window.partitionBy(KEY)
    weighted = joined.select("*", *[F.when(_part(i, TRAIN), F.col("tf") * F.col(f"idf_{i}")).alias(f"x_{i}") for i in every])
    weighted = weighted.select("term", SCORE, *[
        (F.col(f"x_{i}") / F.sqrt(F.sum(F.col(f"x_{i}") * F.col(f"x_{i}")).over(document))).alias(f"w_{i}") for i in every])
    sums = [F.coalesce(F.sum(F.when((F.col(SCORE) >= t) == bool(c), F.col(f"w_{i}"))), F.lit(0.0)).alias(f"s_{i}_{c}")
            for i, t in enumerate(thresholds) for c in (0, 1)]
    terms = cut_lineage(vocabulary.join(weighted.groupBy("term").agg(*sums), "term"))
    totals = terms.agg(*[F.coalesce(F.sum(f"s_{i}_{c}"), F.lit(0.0)).alias(f"s_{i}_{c}") for i in every for c in (0, 1)]).first()
    return ModelTable(terms, found["all"], [found[f"v{i}"] for i in every], [(totals[f"s_{i}_0"], totals[f"s_{i}_1"]) for i in every], trained)


@dataclass
class SweepRun:
    """One threshold's model, the sizes of its parts, and the documents that all thresholds share."""

    threshold: float
    number: int
    model: NaiveBayesModel
    sizes: dict
    documents: DataFrame
    doc_terms: DataFrame

    def scored(self, part: str) -> DataFrame:
        """The part's rows with label, prediction and probability."""
        mine = _part(self.number, part)
        rows = self.documents.filter(mine).select(KEY, TEXT, SCORE, (F.col(SCORE) >= self.threshold).cast("int").alias("label"))
        return self.model.attach_scores(rows, self.model.document_scores(self.doc_terms.filter(mine), KEY), KEY).drop(KEY)


def sweep_thresholds(frame: DataFrame, thresholds: list[float], seed: int = 42) -> list[SweepRun]:
    """Relabel, split and fit for every threshold; ``frame`` holds the distinct training rows.

    The terms of the documents stay cached until one of the runs is released with
    ``doc_terms.unpersist()``.
    """
    split, sizes = split_by_thresholds(frame, thresholds, seed)
    documents = cut_lineage(split.withColumn(KEY, row_key(TEXT, SCORE)))
    parts = [f"part_{i}" for i in range(len(thresholds))]
    doc_terms = document_terms(documents, KEY, F.col(TEXT), carry=[SCORE, *parts]).persist()
    models = fit_together(doc_terms, thresholds, sizes)
    return [SweepRun(t, i, models.model(i), {p: sum(sizes[i][p].values()) for p in PARTS}, documents, doc_terms)
            for i, t in enumerate(thresholds)]


def validation_metrics(runs: list[SweepRun]) -> list[dict]:
    """recall, f1, precision, roc_auc and avg_precision of every run, from one set of jobs over all runs' rows."""
    scored = None
    for run in runs:
        rows = run.scored(VALIDATION).select(F.lit(run.number).alias("run"), "label", "prediction", "probability")
        scored = rows if scored is None else scored.unionByName(rows)
    found = {r.run: r.asDict() for r in evaluate.metrics_by_group(cut_lineage(scored), "run").collect()} if runs else {}
    return [{k: v for k, v in found[run.number].items() if k != "run"} for run in runs]

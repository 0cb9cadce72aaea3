"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read the words of a text: insults and threats emit
weight, and target, negation and reported speech remember what the clause has
said so far. Composed, they emit each insult or threat under the clause's
state, so "you idiot", "not an idiot" and "he called her an idiot" count as
three kinds of evidence. A threat counts if its clause also names a target,
before or after it. The words that insult are learned from labelled
texts, as whole words or as word beginnings (which covers inflections and
languages without a list), and a logistic model weighs the kinds.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.llm.common import stored, table

# The grammar is fitted on at most this many labelled texts, drawn by a hash of their id.
TRAINING_ROWS = 20_000

INSULTS = ("asshole", "bastard", "bitch", "clown", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser",
           "moron", "pathetic", "scum", "stupid", "trash", "ugly", "worthless")
THREATS = ("beat", "burn", "destroy", "hang", "hurt", "kill", "murder", "shoot", "stab")
TARGETS = ("he", "she", "they", "you", "your", "du", "ihr", "sie", "tu", "vous", "ustedes", "usted")
NEGATIONS = ("isn't", "never", "no", "not", "kein", "keine", "nicht", "jamais", "pas", "nunca")
REPORTS = ("called", "calls", "quoted", "said", "says", "wrote", "sagte", "dit", "dijo")

# What is emitted: an insult under each clause state, and threats.
KINDS = ("plain", "at_target", "negated", "reported", "threat")

# A threat without a target is held until its clause names one, or ends.
HOLD, RELEASE, DROP = "hold", "release", "drop"

PREFIX_CHARS = range(4, 11)
SEED_WEIGHT = 3.0
LEAST_WEIGHT = math.log(12)
LEAST_SHARE = 0.01

# The model without labels. Insults that are denied or quoted need labels to count beside a fitted model.
BUILT_IN_WEIGHT, BUILT_IN_INTERCEPT = 2.0, -2.0
ASSERTED = ("plain", "at_target", "threat")

_LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
MOST_WORDS = 400_000


class Reading(NamedTuple):
    """What one word is to the grammar."""

    symbol: str
    weight: float = 0.0


END = Reading("end")


def compose_grammar() -> dict[tuple[int, str], tuple[int, str | None]]:
    """The composed transducer: (state, symbol) to (state, kind emitted or what becomes of held threats).

    The state has a bit for each modifier seen in the clause.
    """
    target, negation, report = 1, 2, 4
    rules = {}
    for state in range(8):
        for symbol, bit in (("target", target), ("negation", negation), ("report", report)):
            rules[state, symbol] = state | bit, None
        softened = state & (negation | report)
        if not softened:
            rules[state, "target"] = state | target, RELEASE
        rules[state, "end"] = 0, DROP
        kind = ("reported" if state & report else "negated" if state & negation
                else "at_target" if state & target else "plain")
        rules[state, "insult"] = state, kind
        rules[state, "threat"] = state, None if softened else "threat" if state & target else HOLD
    return rules


class Grammar:
    """Reads texts with a lexicon of insulting words and word beginnings."""

    def __init__(self, insults: dict[str, float]) -> None:
        self.insults = insults
        self.rules = compose_grammar()
        self.modifiers = {w: Reading(symbol) for symbol, words in (
            ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}
        self.known: dict[str, tuple[Reading, ...]] = {}

    def read_word(self, word: str) -> tuple[Reading, ...]:
        """The readings of a lower-case run of non-blanks, nearly always none."""
        found = []
        for part in _LETTERS.findall(word):
            starts = [self.insults[part[:n]] for n in PREFIX_CHARS if n <= len(part) and part[:n] in self.insults]
            weight = max([*starts, self.insults.get(part + "$", 0.0)])
            if weight:
                found.append(Reading("insult", weight))
            elif part in THREATS:
                found.append(Reading("threat", SEED_WEIGHT))
            elif part in self.modifiers:
                found.append(self.modifiers[part])
        if _CLAUSE_END.search(word):
            found.append(END)
        return tuple(found)

    def evidence(self, text: str) -> list[float]:
        """Weight emitted per kind over the whole text, on a log scale."""
        words = text.lower().split()
        missing = set(words).difference(self.known)
        if len(self.known) + len(missing) > MOST_WORDS:
            self.known.clear()
            missing = set(words)
        self.known.update((w, self.read_word(w)) for w in missing)
        sums, state, held = dict.fromkeys(KINDS, 0.0), 0, 0.0
        for reading in itertools.chain.from_iterable(filter(None, map(self.known.__getitem__, words))):
            state, kind = self.rules[state, reading.symbol]
            if kind == HOLD:
                held += reading.weight
            elif kind in (RELEASE, DROP):
                sums["threat"] += held if kind == RELEASE else 0.0
                held = 0.0
            elif kind:
                sums[kind] += reading.weight
        return [math.log1p(v) for v in sums.values()]


class ToxicityModel(NamedTuple):
    insults: dict[str, float]
    weights: list[float]
    intercept: float


def _word_starts(text: str) -> set[str]:
    words = set(_LETTERS.findall(text.lower()))
    return {w[:n] for w in words for n in PREFIX_CHARS if n <= len(w)} | {w + "$" for w in words}


def _count_features(rows: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """In how many texts each word or word beginning occurs."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                seen: Counter[str] = Counter()
                for text in batch["text"][at:at + 500]:
                    starts = _word_starts(text.as_py())
                    seen.update(starts if wanted is None else starts & wanted)
                yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                                 ["feature", "texts"])

    return rows.select("text").mapInArrow(count, "feature string, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))


def _surprise(toxic: int, clean: int, rate: float) -> float:
    """How unlikely so many toxic texts are by chance: minus the log of a Chernoff bound."""
    share = toxic / (toxic + clean)
    if share <= rate:
        return 0.0
    rest = (1 - share) * math.log((1 - share) / (1 - rate)) if clean else 0.0
    return (toxic + clean) * (share * math.log(share / rate) + rest)


def learn_insults(rows: DataFrame) -> dict[str, float]:
    """Words and word beginnings that toxic texts use far more often than others, with their log odds.

    A beginning gives way to a longer one that nearly the same texts have, and
    covers the longer ones that it does not give way to.
    """
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    insults = {w + "$": SEED_WEIGHT for w in INSULTS}
    if not toxic or not clean:
        return insults
    least = max(3, math.ceil(LEAST_SHARE * toxic))
    # At most 1 / LEAST_SHARE times the features of one text reach the driver.
    often = {r["feature"]: r["texts"] for r in _count_features(rows.filter("label = 1"), None).filter(F.col("texts") >= least).collect()}
    other = {r["feature"]: r["texts"] for r in _count_features(rows.filter("label = 0"), frozenset(often)).collect()}
    odds = {f: math.log((n + 0.5) / (toxic + 1) * (clean + 1) / (other.get(f, 0) + 0.5)) for f, n in often.items()
            if _surprise(n, other.get(f, 0), toxic / (toxic + clean)) > math.log(20 * len(often))}
    longer = Counter()
    for f, n in often.items():
        if not f.endswith("$"):
            longer[f[:-1]] = max(longer[f[:-1]], n)
    for f in sorted(odds, key=len):
        covered = any(f[:n] in insults for n in PREFIX_CHARS if n < len(f))
        if odds[f] >= LEAST_WEIGHT and not covered and longer[f] < 0.95 * often[f]:
            insults[f] = odds[f]
    return insults


def training_texts(documents: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Distinct labelled texts for the fit, at most ``TRAINING_ROWS``, stored.

    The drawn labels are few enough to broadcast, so no other text is moved.
    """
    drawn = (labels.filter(usable & F.col("toxic").isin(0, 1))
             .select("doc_id", F.col("toxic").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_ROWS))
    return stored(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                  .join(F.broadcast(drawn), "doc_id").select("text", "label").dropDuplicates(), "training")


def _evidence(rows: DataFrame, insults: dict[str, float], keep: list[str]) -> DataFrame:
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults)
        for batch in batches:
            found = pa.array([grammar.evidence(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), found], [*keep, "evidence"])

    kept = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.select(*keep, "text").mapInArrow(read, f"{kept}, evidence array<double>")


def fit(documents: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Learn the lexicon and the weights from the labels for which ``usable`` holds.

    Without labels of both kinds the built-in insults alone decide. A kind of
    evidence that no labelled text shows counts as it does without labels: one
    built-in word gives at least the same score.
    """
    rows = training_texts(documents, labels, usable)
    insults = learn_insults(rows)
    if rows.select("label").distinct().count() < 2:
        return ToxicityModel(insults, [BUILT_IN_WEIGHT] * len(KINDS), BUILT_IN_INTERCEPT)
    seen = stored(_evidence(rows, insults, ["label"]), "evidence")
    most = seen.agg(*(F.max(F.col("evidence")[i]).alias(kind) for i, kind in enumerate(KINDS))).first()
    fitted = LogisticRegression(regParam=1e-3, standardization=False).fit(
        seen.select("label", array_to_vector("evidence").alias("features")))
    built_in = BUILT_IN_WEIGHT + max(0.0, BUILT_IN_INTERCEPT - fitted.intercept) / math.log1p(SEED_WEIGHT)
    weights = [built_in if kind in ASSERTED and not most[kind] else float(weight)
               for kind, weight in zip(KINDS, fitted.coefficients)]
    return ToxicityModel(insults, weights, float(fitted.intercept))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Id, score from 0 to 1 and predicted label of every text; a null text counts as empty."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    z = sum((F.col("evidence")[i] * w for i, w in enumerate(model.weights)), F.lit(model.intercept))
    return (_evidence(rows, model.insults, ["doc_id"])
            .select("doc_id", (1 / (1 + F.exp(-z))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, kept out of the fit to measure it."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, fitted on the labels that are not held out."""
    documents = table(spark, folder, "documents")
    model = fit(documents, table(spark, folder, "labels"), ~held_out())
    return score(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the grammar does not reject. Rows that share an id are judged together."""
    rejected = (score(documents, fit(documents, labels, ~held_out())).filter("predicted = 1")
                .select(F.col("doc_id").alias("_rejected")).distinct())
    return documents.join(rejected, documents["doc_id"].eqNullSafe(F.col("_rejected")), "left_anti")

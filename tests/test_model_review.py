"""Calibration, bias by term, backtests, explanations and the annotation queue, against plain Python."""

import datetime as dt
import random
from itertools import product

import pytest

from quillguard.operators import backtest, calibration, term_bias
from quillguard.operators.naive_bayes import fit_naive_bayes
from quillguard.plans import model_review

SCORED = "comment_text string, label int, probability double"


def scored_rows(n, seed):
    rng = random.Random(seed)
    words = ["vile", "kind", "you", "the", "Dog", "dog!"]
    return [(" ".join(rng.choices(words, k=rng.randrange(5))), int(rng.random() < 0.4), rng.randrange(12) / 12) for _ in range(n)]


def least_squares(rows):
    """The best non-decreasing fit by its min-max formula: the largest, over starts, of the smallest mean over ends."""
    scores = sorted({p for _, _, p in rows})

    def mean(a, b):
        found = [y for _, y, p in rows if a <= p <= b]
        return sum(found) / len(found)

    return {s: max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


@pytest.mark.parametrize("rows_per_range", [1, 3, 1000])
def test_calibration_is_the_best_rising_fit(spark, rows_per_range):
    rows = scored_rows(90, rows_per_range)
    scored = spark.createDataFrame(rows, SCORED)
    fitted = calibration.fit_calibration(scored, rows_per_range=rows_per_range)
    found = fitted.orderBy("score_from").collect()
    want = least_squares(rows)
    for s, value in want.items():
        assert [r.calibrated_probability for r in found if r.score_from <= round(s, 9) <= r.score_to] == [pytest.approx(value)]
    assert len(found) == len({round(v, 12) for v in want.values()}) and sum(r.row_count for r in found) == 90
    for r in calibration.calibrate(scored, fitted).collect():
        assert r.calibrated_probability == pytest.approx(want[r.probability])


def test_calibration_outside_its_scores(spark):
    fitted = calibration.fit_calibration(spark.createDataFrame([("", y, p) for p, y in [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)]], SCORED))
    assert sorted(map(tuple, fitted.collect())) == [(0.0, 0.1, 0.1, 1, 0), (0.5, 0.2, 0.3, 2, 1), (1.0, 0.4, 0.4, 1, 1)]
    others = spark.createDataFrame([(0.0,), (0.15,), (0.39,), (0.9,), (None,)], "probability double")
    assert {r.probability: r.calibrated_probability for r in calibration.calibrate(others, fitted).collect()} == {
        0.0: 0.0, 0.15: 0.0, 0.39: 0.5, 0.9: 1.0, None: None}
    empty = calibration.fit_calibration(spark.createDataFrame([], SCORED))
    assert empty.count() == 0 and calibration.calibrate(others, empty).filter("calibrated_probability IS NULL").count() == 5


def area(toxic, harmless):
    pairs = [(a > b) + (a == b) / 2 for a, b in product(toxic, harmless)]
    return pytest.approx(sum(pairs) / len(pairs)) if pairs else None


def test_term_areas_match_all_pairs(spark):
    rows = [*scored_rows(120, 5), ("everywhere", 1, 0.5)]
    rows = [(f"{text} all", y, p) for text, y, p in rows]
    got = {r.term: tuple(r[1:]) for r in term_bias.term_bias(spark.createDataFrame(rows, SCORED)).collect()}

    def scores(term, label, inside):
        return [p for text, y, p in rows if y == label and (term in text.lower().replace("!", "").split()) == inside]

    assert set(got) == {"vile", "kind", "you", "the", "dog", "all", "everywhere"}
    for term, values in got.items():
        toxic, harmless = scores(term, 1, True), scores(term, 0, True)
        assert values == (len(toxic) + len(harmless), len(toxic), area(toxic, harmless),
                          area(scores(term, 1, False), harmless), area(toxic, scores(term, 0, False)))


def test_backtest_equals_separate_fits(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(160):
        toxic = rng.random() < 0.4
        text = " ".join(rng.choices(["vile", "awful", "you", "the"] if toxic else ["kind", "nice", "you", "the"], k=3))
        rows.append((text, rng.choice([0.5, 0.8]) if toxic else 0.1, dt.datetime(2025, rng.randrange(2, 5), 28, 23, 59)))
    rows += [("only", 0.1, dt.datetime(2025, 1, 5)), (None, 0.9, dt.datetime(2025, 1, 1)), ("undated", 0.9, None), ("nan", float("nan"), dt.datetime(2025, 1, 1))]
    got = {r.month: r for r in backtest.monthly_backtest(spark.createDataFrame(rows, "comment_text string, toxicity double, created_date timestamp")).collect()}
    assert sorted(got) == [dt.date(2025, m, 1) for m in range(1, 5)]
    usable = [r for r in rows if r[0] and r[2] and r[1] == r[1]]
    for month, r in got.items():
        train = {(t, s, int(s >= 0.5)) for t, s, at in usable if at.date() < month}
        test = {(t, s, int(s >= 0.5)) for t, s, at in usable if at.date().replace(day=1) == month}
        assert (r.train_rows, r.test_rows, r.toxic_rows) == (len(train), len(test), sum(y for *_, y in test))
        if len({y for *_, y in train}) < 2:
            assert (r.recall, r.roc_auc, r.average_precision) == (None, None, None)
            continue
        schema = "comment_text string, toxicity double, label int"
        scored = fit_naive_bayes(spark.createDataFrame(list(train), schema)).score(spark.createDataFrame(list(test), schema), "comment_text").collect()
        toxic = [x for x in scored if x.label]
        assert r.recall == pytest.approx(sum(x.prediction for x in toxic) / len(toxic))
        assert r.roc_auc == area([round(x.probability, 9) for x in toxic], [round(x.probability, 9) for x in scored if not x.label])


@pytest.fixture(scope="module")
def model(spark):
    return fit_naive_bayes(spark.createDataFrame(
        [("vile awful words", 1), ("vile dog", 1), ("kind words", 0), ("kind dog people", 0), ("nice people", 0)], "comment_text string, label int"))


def test_explanations_add_up_to_the_score(spark, model):
    texts = [(1, "VILE!! vile awful dog"), (2, "vile awful dog, kind words"), (3, "unknown"), (4, ""), (5, "kind")]
    docs = spark.createDataFrame(texts, "reply_id long, message string")
    got = [tuple(r) for r in model.toxic_terms(docs, "message", "reply_id", most=2).orderBy("reply_id", "position").collect()]
    assert [r[:3] for r in got] == [(1, 1, "vile"), (1, 2, "awful"), (2, 1, "vile"), (2, 2, "awful")]
    every = model.toxic_terms(docs.filter("reply_id = 1"), "message", "reply_id", most=9).collect()
    z = model.score(docs.filter("reply_id = 1"), "message").first().z
    assert sum(r.contribution for r in every) == pytest.approx(z - model.log_prior_ratio, abs=1e-7)


def test_queue_takes_new_uncertain_texts_once(spark, model):
    events = spark.createDataFrame([(5, "Vile words"), (2, "vile, WORDS 1"), (3, "kind"), (4, "!!"), (6, "vile dog"), (7, "vile"), (8, "zz"), (9, "yy")],
                                   "seq long, message string")
    training = spark.createDataFrame([("Vile DOG.",), ("vile dog",)], "comment_text string")
    got = model_review.least_certain(events, training, model).collect()
    assert {r.normalized: (r.message, r.event_count) for r in got} == {
        "vile words": ("vile, WORDS 1", 2), "kind": ("kind", 1), "vile": ("vile", 1), "zz": ("zz", 1), "yy": ("yy", 1)}
    distances = [(round(abs(r.probability - 0.5), 9), r.normalized) for r in got]
    assert distances == sorted(distances) and [r.position for r in got] == [1, 2, 3, 4, 5]
    for r in got:
        assert r.probability == pytest.approx(model.score(spark.createDataFrame([(r.message,)], "t string"), "t").first().probability, abs=1e-9)
    assert [r.normalized for r in model_review.least_certain(events, training, model, 2).collect()] == [r.normalized for r in got[:2]]

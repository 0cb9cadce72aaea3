import pytest

from quillguard.operators.quality import ValidationFailed
from quillguard.plans import curation, events, modeling, release
from quillguard.plans.common import table


def test_each_release_adds_a_version_and_scores_with_it(spark, sf001, scratch):
    before = modeling.registry.next_version(table(spark, sf001, "model_stages"), "MultinomialNB")
    runs = [release.model_release(spark, sf001, folder=scratch).collect() for _ in range(2)]
    assert [{r.model_version for r in run} for run in runs] == [{before}, {before + 1}]
    assert all(len(run) == table(spark, sf001, "api_requests").count() for run in runs)
    scores = [sorted((r.request_id, r.received_at, r.toxicity_label, round(r.toxicity_probability, 9)) for r in run)
              for run in runs]
    assert scores[0] == scores[1]
    entries = spark.read.parquet(f"{scratch}/stages").orderBy("change_id").collect()
    assert [(e.version, e.stage) for e in entries] == [
        (before, "None"), (before, "Production"), (before + 1, "None"), (before + 1, "Production")]


def test_failed_expectation_fails_the_validation_job_when_asked(spark, sf001):
    with pytest.raises(ValidationFailed):
        curation.silver_validation(spark, sf001, raise_on_failure=True)

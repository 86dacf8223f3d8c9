"""Tests for the label model (known accuracies, reference EM) and classifier (held-out texts)."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shareledger.llm import jobs, label_model
from shareledger.llm.label_model import ABSTAIN, LabelModel
from shareledger.llm.quality_classifier import QualityClassifier
from tests.llm.samples import make_documents_df, low_quality_text, prose
from tests.support import collect_sorted


def test_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.8, 0.7, 0.55])
    labels = (rng.random(100_000) < 0.6)[:, None]
    votes = np.where(rng.random((100_000, 5)) < accuracies, labels, ~labels).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.025)
    majority = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == labels[:, 0]).mean() > (
        majority == labels[:, 0]
    ).mean()


def test_em_on_vote_pattern_counts_matches_per_document_em():
    rng = Random(0)
    labels = [rng.random() < 0.7 for _ in range(300)]
    votes = [
        rng.choices([label, 1 - label, ABSTAIN], [7, 1, 2], k=4) for label in labels
    ]
    pseudocount = label_model._PRIOR_DOCUMENTS + label_model._CLASS_PRIOR * len(votes)
    class_shares, vote_rates = [0.5, 0.5], np.tile(label_model._PRIOR_VOTES, (4, 1, 1))
    for _ in range(150):
        class_counts, vote_counts = [pseudocount, pseudocount], np.tile(
            pseudocount * label_model._PRIOR_VOTES, (4, 1, 1)
        )
        for doc_votes in (list(enumerate(map(int, row))) for row in votes):
            joint = [
                class_shares[c]
                * math.prod(
                    vote_rates[n, c, vote] for n, vote in doc_votes if vote != ABSTAIN
                )
                for c in (0, 1)
            ]
            for c in (0, 1):
                class_counts[c] += joint[c] / sum(joint)
                for n, vote in doc_votes:
                    vote_counts[n, c, vote] += joint[c] / sum(joint)
        class_shares, vote_rates = [
            count / sum(class_counts) for count in class_counts
        ], vote_counts / np.array(class_counts)[:, None]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.class_shares == pytest.approx(class_shares, abs=1e-6)
    assert model.vote_rates == pytest.approx(vote_rates, abs=1e-6)


def make_corpus(spark, seed, n_good, n_bad):
    rng = Random(seed)
    rows = [(n, prose(rng, rng.randint(20, 300))) for n in range(n_good)]
    return make_documents_df(
        spark, rows + [(-1 - n, low_quality_text(rng, n)) for n in range(n_bad)]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(make_corpus(spark, 1, 600, 80), training_rows=400)


def test_classifies_held_out_documents(spark, classifier):
    filtered_df = classifier.keep_good(make_corpus(spark, 2, 200, 40))
    assert collect_sorted(filtered_df, "doc_id") == [(n,) for n in range(200)]
    assert all(
        0.5 < accuracy <= 1 for accuracy in classifier.labeller_accuracies.values()
    )


@pytest.mark.parametrize("good, bad", [(300, 0), (100, 300)])
def test_decision_boundary_is_robust_to_class_imbalance(spark, good, bad):
    corpus_df = make_corpus(spark, 3, good, bad)
    filtered_df = QualityClassifier.fit(corpus_df).keep_good(corpus_df)
    assert collect_sorted(filtered_df, "doc_id") == [(n,) for n in range(good)]


def test_handles_edge_case_rows(spark, classifier):
    long_text = prose(Random(4), 200_000)
    input_df = make_documents_df(
        spark, [(1, None), (2, ""), (3, " \n"), (None, long_text), (None, long_text)]
    )
    conflicting_df = input_df.withColumns(
        {name: F.lit(1) for name in ("id", "votes", "score", "features")}
    )
    for model in (classifier, QualityClassifier.fit(conflicting_df)):
        assert (
            collect_sorted(model.keep_good(conflicting_df))
            == [(None, long_text, None, 1, 1, 1, 1)] * 2
        )
    assert (
        collect_sorted(input_df.filter("doc_id > 0").select(classifier.score("text")))
        == [(0.0,)] * 3
    )


def test_score_threshold_is_inclusive(spark, classifier):
    input_df = make_corpus(spark, 5, 1, 0)
    (score,) = input_df.select(classifier.score("text")).first()
    thresholds = (score, math.nextafter(score, 2))
    assert [
        classifier.keep_good(input_df, threshold=threshold).count()
        for threshold in thresholds
    ] == [1, 0]


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    untrained = QualityClassifier.fit(empty_df)
    assert untrained.keep_good(empty_df).isEmpty()
    assert collect_sorted(
        untrained.keep_good(make_documents_df(spark, [(1, "a"), (2, "")])), "doc_id"
    ) == [(1,)]


def test_job_agrees_with_sample_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    labelled_scores_df = jobs.quality_scores(spark, input_dir).join(
        jobs.read_table(spark, input_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        collect_sorted(
            labelled_scores_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.08

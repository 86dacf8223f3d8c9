"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labeling functions vote on every document, and a `LabelModel` is fitted to the vote
pattern counts. Its posteriors are used as soft labels to train a linear scorer over hashed words
and word shapes. The scorer makes the final prediction, so it generalizes to documents on which the
labeling functions abstain or disagree.

The texts are scanned twice, once for voting and once for scoring, and are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.llm.arrays import Lists, logistic, lengths_to_offsets
from shareledger.llm.frames import bounded_sample, configure_session, sanitize_text
from shareledger.llm.label_model import LabelModel
from shareledger.llm.text_signals import LABELING_FUNCTIONS, LabelingFunction, TextBatch

# Limits the vote patterns collected to the driver to 3 ** _MAX_LABELLERS.
_MAX_LABELLERS = 12
_BUCKETS = 1 << 14

_TRAINING_STEPS = 1500
_BATCH_SIZE = 64
_LEARNING_RATE = 1.0
_REGULARIZATION = 2e-5
# Damps early updates to rare features, which would otherwise overfit individual documents.
_INITIAL_ACCUMULATOR = 1e-3


@dataclass(frozen=True)
class QualityClassifier:
    """Linear model: the log odds of high quality are `bias` plus the mean feature score per word."""

    weights: np.ndarray
    bias: float
    labeller_accuracies: dict[str, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text: str = "text",
        labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        training_rows: int = 6000,
    ) -> "QualityClassifier":
        """Fit the label model on all documents and the scorer on at most `training_rows` of them.

        Null and empty texts are excluded from scorer training, and rows are not deduplicated. With
        empty input, the classifier accepts every text that has words. Other columns are ignored.
        """
        if not 0 < len(labellers) <= _MAX_LABELLERS:
            raise ValueError(f"give between 1 and {_MAX_LABELLERS} labellers")
        configure_session(documents.sparkSession)
        texts_df = documents.select(
            F.col(id_column).alias("id"), sanitize_text(text).alias("text")
        )
        votes = _encode_votes(F.col("text"), labellers).alias("votes")
        vote_patterns = (
            texts_df.select(votes).groupBy("votes").count().toArrow().sort_by("votes")
        )
        counts = vote_patterns["count"].to_numpy()
        label_model = LabelModel.fit(
            _decode_votes(vote_patterns["votes"], labellers), counts
        )

        features_udf = F.arrow_udf(
            _extract_features, "buckets array<smallint>, shares array<float>"
        )
        sample = (
            bounded_sample(texts_df, ["id"], counts.sum(), training_rows)
            .filter(F.col("text").rlike(r"\S"))
            .select("id", votes, features_udf("text").alias("features"))
            .select("votes", "features.*")
            .toArrow()
        )
        weights, bias = _fit_scorer(
            Lists.of(sample["buckets"]),
            Lists.of(sample["shares"]).values,
            label_model.posterior(_decode_votes(sample["votes"], labellers)),
        )
        names = [labeller.name for labeller in labellers]
        return cls(weights, bias, dict(zip(names, label_model.accuracies.tolist())))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words.

        Texts of any length are scored in full.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            batch = TextBatch(texts)
            word_scores = sum(
                self.weights[buckets] for buckets in batch.hashed_features(_BUCKETS)
            )
            mean = batch.words.total(word_scores) / np.maximum(batch.words.counts, 1)
            return pa.array(
                np.where(batch.words.counts > 0, logistic(self.bias + mean), 0.0)
            )

        return F.arrow_udf(score_batch, "double")(sanitize_text(text))

    def keep_good(
        self, documents: DataFrame, *, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter to documents scoring at least `threshold`, leaving their columns unchanged."""
        return documents.filter(self.score(text) >= threshold)


def _encode_votes(text: Column, labellers: Sequence[LabelingFunction]) -> Column:
    """Encode a text's votes as a base-3 integer with one digit per labeling function."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        batch = TextBatch(texts)
        return pa.array(
            sum(labeller.votes(batch) * 3**i for i, labeller in enumerate(labellers))
        )

    return F.arrow_udf(encode_batch, "long")(text)


def _decode_votes(
    votes: pa.ChunkedArray, labellers: Sequence[LabelingFunction]
) -> np.ndarray:
    return votes.to_numpy()[:, None] // 3 ** np.arange(len(labellers)) % 3


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return each text's distinct feature buckets and their counts, normalized by word count."""
    batch = TextBatch(texts)
    keys = [
        batch.words.text_of * _BUCKETS + hashes
        for hashes in batch.hashed_features(_BUCKETS)
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_idx, buckets = np.divmod(unique_keys, _BUCKETS)
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    columns = [
        buckets.astype(np.int16),
        (counts / batch.words.counts[text_idx]).astype(np.float32),
    ]
    lists = [Lists(column, offsets).to_arrow() for column in columns]
    return pa.StructArray.from_arrays(lists, ["buckets", "shares"])


def _fit_scorer(
    buckets: Lists, frequencies: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit logistic regression to soft `labels` using AdaGrad over mini-batches in a fixed order."""
    # Fix the bias at the corpus log odds, so texts with unseen features get an average score.
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    weights = np.zeros(_BUCKETS)
    accumulator = np.full(_BUCKETS, _INITIAL_ACCUMULATOR)
    batch_starts = range(0, len(labels), _BATCH_SIZE)
    row_indices = buckets.owners
    for step in range(_TRAINING_STEPS if batch_starts else 0):
        start = batch_starts[step % len(batch_starts)]
        targets = labels[start : start + _BATCH_SIZE]
        span = slice(buckets.offsets[start], buckets.offsets[start + len(targets)])
        row = row_indices[span] - start
        bucket = buckets.values[span]
        freq = frequencies[span]
        error = (
            logistic(bias + np.bincount(row, weights[bucket] * freq, len(targets)))
            - targets
        )
        gradient = np.bincount(bucket, error[row] * freq, _BUCKETS) / _BATCH_SIZE
        gradient += _REGULARIZATION * weights
        accumulator += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return weights, bias

"""Estimate the reliability of labelling functions from their agreement, without ground truth.

This is the model of Dawid and Skene (1979) with abstentions: given a document's true class, each
labelling function casts one of three votes with its own probabilities. Documents with the same
votes are interchangeable, so expectation-maximisation needs only a count per vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from shareledger.llm.arrays import logistic

BAD, GOOD, ABSTAIN = 0, 1, 2

# Prior vote probabilities for bad and good documents. A labelling function detects only one kind of
# defect (low recall), but its BAD votes are rarely wrong (high precision).
_PRIOR_VOTES = np.array([[0.45, 0.25, 0.30], [0.01, 0.69, 0.30]])
# Weight of the prior in each class, as a fraction of the corpus. Without it, a corpus with no bad
# documents would be split into two classes on some irrelevant feature.
_CLASS_PRIOR = 0.02
_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Class proportions, and `vote_rates` indexed by labelling function, true class and vote."""

    class_shares: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit to distinct vote patterns (a column per labelling function) and document counts."""
        one_hot_votes = patterns[:, :, None] == np.array([BAD, GOOD, ABSTAIN])
        prior_weight = _PRIOR_DOCUMENTS + _CLASS_PRIOR * counts.sum()
        model = cls(np.full(2, 0.5), np.tile(_PRIOR_VOTES, (patterns.shape[1], 1, 1)))
        for _ in range(_MAX_ITERATIONS):
            p_good = model.posterior(patterns)
            expected_counts = np.stack([1 - p_good, p_good], axis=1) * counts[:, None]
            class_sizes = expected_counts.sum(axis=0) + prior_weight
            vote_counts = (
                np.einsum("pc,plv->lcv", expected_counts, one_hot_votes)
                + prior_weight * _PRIOR_VOTES
            )
            previous = model
            model = cls(
                class_sizes / class_sizes.sum(), vote_counts / class_sizes[:, None]
            )
            if np.abs(model.vote_rates - previous.vote_rates).max() < _TOLERANCE:
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the GOOD class for each vote pattern."""
        log_ratios = np.log(self.vote_rates[:, GOOD] / self.vote_rates[:, BAD])
        # Abstentions are correlated (e.g. on short text), so they are not counted as evidence.
        log_ratios[:, ABSTAIN] = 0
        log_odds = log_ratios[np.arange(patterns.shape[1]), patterns].sum(axis=1)
        return logistic(
            log_odds + np.log(self.class_shares[GOOD] / self.class_shares[BAD])
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.vote_rates[:, :, [BAD, GOOD]] * self.class_shares[:, None]
        return (joint[:, BAD, BAD] + joint[:, GOOD, GOOD]) / joint.sum(axis=(1, 2))

"""Weak supervision: estimate the reliability of noisy labeling functions (LFs) from their agreement.

An LF flags a row, clears it or abstains. The generative model has a latent class, flagged or clear, and a flag
probability per LF and class; abstentions carry no information. Optionally, an LF's probabilities are also conditioned
on the vote of one other LF, chosen by the Chow-Liu algorithm, so that correlated LFs are not double-counted.

Spark counts the occurrences of each vote pattern over all rows. Expectation-maximization (EM) needs only these counts,
so its input size is bounded by the number of possible patterns rather than the number of rows.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLEAR, FLAG, ABSTAIN = 0, 1, 2

# Prior pseudo-counts, indexed by [class, vote]: LFs rarely flag a clear row.
_PRIOR_VOTES = np.array([[9.9, 0.1], [1.0, 1.0]])
_PRIOR_ROWS = np.array([4.0, 1.0])
# Cap on the estimated false positive rate of an LF without a parent, however few rows are clear.
_MAX_FALSE_FLAG_RATE = 1 / 3
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100_000


class LabelModel(NamedTuple):
    """A fitted model. ``flag_rates`` is indexed by [LF, class, parent vote]; ``parents`` is -1 for no parent."""

    flagged_share: float
    parents: np.ndarray
    flag_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row belongs to the flagged class, given its array of votes."""
        log_odds = F.lit(_logit(self.flagged_share))
        for lf_index, (parent, weights) in enumerate(
            zip(self.parents.tolist(), _vote_weights(self.flag_rates))
        ):
            parent_vote = votes[parent] if parent >= 0 else F.lit(ABSTAIN)
            log_odds += F.get(
                F.lit(weights.ravel().tolist()), 3 * parent_vote + votes[lf_index]
            )
        return 1 / (1 + F.exp(-log_odds))


def vote(flag_condition: Column, clear_condition: Column) -> Column:
    """Build an LF's vote column. It abstains when neither condition is true, including when both are null."""
    return F.when(flag_condition, FLAG).when(clear_condition, CLEAR).otherwise(ABSTAIN)


def fit_label_model(
    df: DataFrame,
    votes: list[Column],
    label: Column | None = None,
    correlated: bool = False,
) -> LabelModel:
    """Fit the model to the votes on all rows. ``label`` is 1 or 0 for labeled rows and null otherwise.

    ``accuracies`` holds each LF's accuracy excluding abstentions, and ``correlations`` holds the within-class
    correlations between the LFs' flags. Empty input returns the prior.
    """
    label = F.coalesce(F.lit(None) if label is None else label, F.lit(-1)).cast("int")
    pattern_counts = (
        df.groupBy(F.array(*votes).alias("votes"), label.alias("known"))
        .count()
        .toArrow()
    )
    patterns = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(votes))
    )
    return fit_patterns(
        patterns,
        pattern_counts["count"].to_numpy(),
        pattern_counts["known"].to_numpy(),
        correlated,
    )


def fit_patterns(
    patterns: np.ndarray, counts: np.ndarray, labels: np.ndarray, correlated: bool
) -> LabelModel:
    """Fit the model to vote patterns and their counts. ``labels`` is -1 where the class is unknown."""
    parents = np.full(patterns.shape[1], -1)
    posteriors = np.where(
        labels >= 0, labels, 1 - 0.5 ** (patterns == FLAG).sum(axis=1)
    )
    class_prior, rates, posteriors = _run_em(
        patterns, counts, labels, parents, posteriors
    )
    if correlated:
        parents = _learn_dependency_forest(patterns, _class_weights(counts, posteriors))
        class_prior, rates, posteriors = _run_em(
            patterns, counts, labels, parents, posteriors
        )
    weights = _class_weights(counts, posteriors)
    correct_votes = weights[CLEAR] @ (patterns == CLEAR) + weights[FLAG] @ (
        patterns == FLAG
    )
    accuracies = (correct_votes + 1) / (counts @ (patterns != ABSTAIN) + 2)
    return LabelModel(
        class_prior,
        parents,
        rates,
        accuracies,
        _correlations(patterns == FLAG, weights),
    )


def _run_em(
    patterns: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    parents: np.ndarray,
    posteriors: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run EM to convergence and return the flagged class prior, the flag rates and each pattern's posterior."""
    num_lfs = len(parents)
    flat_indices = (
        9 * np.arange(num_lfs)
        + 3 * np.where(parents >= 0, patterns[:, parents], ABSTAIN)
        + patterns
    )
    for _ in range(_MAX_ITERATIONS):
        weights = _class_weights(counts, posteriors)
        class_prior = (weights[FLAG].sum() + _PRIOR_ROWS[FLAG]) / (
            counts.sum() + _PRIOR_ROWS.sum()
        )
        vote_counts = [
            np.bincount(flat_indices.ravel(), np.repeat(weight, num_lfs), 9 * num_lfs)
            for weight in weights
        ]
        smoothed = (
            np.reshape(vote_counts, (2, num_lfs, 3, 3)).swapaxes(0, 1)[..., :ABSTAIN]
            + _PRIOR_VOTES[:, None, :]
        )
        rates = smoothed[..., FLAG] / smoothed.sum(axis=-1)
        rates[parents < 0, CLEAR] = np.minimum(
            rates[parents < 0, CLEAR], _MAX_FALSE_FLAG_RATE
        )
        # Constrain each LF to be no worse than chance; this also prevents label switching.
        pooled_rates = (
            smoothed[..., FLAG].sum(axis=1, keepdims=True)
            / smoothed.sum(axis=(1, 3))[:, None]
        )
        rates = np.where(
            (rates[:, FLAG] < rates[:, CLEAR])[:, None], pooled_rates, rates
        )
        log_odds = _logit(class_prior) + _vote_weights(rates).ravel()[flat_indices].sum(
            axis=1
        )
        prev_posteriors = posteriors
        posteriors = np.where(labels >= 0, labels, 1 / (1 + np.exp(-log_odds)))
        if counts @ np.abs(posteriors - prev_posteriors) <= _TOLERANCE * counts.sum():
            return float(class_prior), rates, posteriors
    raise ArithmeticError(
        f"The label model did not settle in {_MAX_ITERATIONS} iterations."
    )


def _class_weights(counts: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    """Return the expected row count for each class and pattern."""
    return np.stack([counts * (1 - posteriors), counts * posteriors]).astype(float)


def _vote_weights(rates: np.ndarray) -> np.ndarray:
    """Return each vote's contribution to the log odds of the flagged class, indexed by [LF, parent vote, vote]."""
    clear_ratios = (1 - rates[:, FLAG]) / (1 - rates[:, CLEAR])
    flag_ratios = rates[:, FLAG] / rates[:, CLEAR]
    return np.log(
        np.stack([clear_ratios, flag_ratios, np.ones_like(flag_ratios)], axis=-1)
    )


def _learn_dependency_forest(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the forest that maximizes the log-likelihood gain minus a BIC penalty per edge."""
    num_lfs = patterns.shape[1]
    one_hot = np.eye(3)[patterns].reshape(len(patterns), 3 * num_lfs)
    gain = np.full((num_lfs, num_lfs), -2 * np.log(weights.sum() + 1))
    for weight in weights:
        joint = (one_hot.T * weight @ one_hot).reshape(num_lfs, 3, num_lfs, 3) + 1e-12
        marginal_a, marginal_b, total = (
            joint.sum(axis=axes, keepdims=True) for axes in (3, 1, (1, 3))
        )
        gain += (joint * np.log(joint * total / (marginal_a * marginal_b))).sum(
            axis=(1, 3)
        )
    parents = np.full(num_lfs, -1)
    visited = np.arange(num_lfs) == 0
    while not visited.all():
        parent, child = np.unravel_index(
            np.where(np.outer(visited, ~visited), gain, -np.inf).argmax(), gain.shape
        )
        parents[child], visited[child] = parent if gain[parent, child] > 0 else -1, True
    return parents


def _correlations(flags: np.ndarray, weights: np.ndarray) -> np.ndarray:
    covariance = 1e-12 * np.eye(flags.shape[1])
    for weight in weights:
        centered = flags - weight @ flags / max(weight.sum(), 1e-12)
        covariance += centered.T * weight @ centered
    std = np.sqrt(np.diag(covariance))
    return covariance / np.outer(std, std)


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))

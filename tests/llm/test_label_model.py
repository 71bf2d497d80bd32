import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.label_model import ABSTAIN, CLEAR, FLAG, fit_label_model, fit_patterns

ACCURACIES = np.array([0.95, 0.85, 0.75, 0.7, 0.6])


def simulate_votes(num_rows=40_000, seed=0):
    rng = np.random.default_rng(seed)
    y_true = (rng.random(num_rows) < 0.25).astype(int)
    votes = np.where(
        rng.random((num_rows, len(ACCURACIES))) < ACCURACIES,
        y_true[:, None],
        1 - y_true[:, None],
    )
    return y_true, np.where(rng.random(votes.shape) < 0.2, ABSTAIN, votes)


def fitted(votes, gold_labels, correlated):
    patterns, counts = np.unique(
        np.column_stack([votes, gold_labels]), axis=0, return_counts=True
    )
    return fit_patterns(patterns[:, :-1], counts, patterns[:, -1], correlated)


def test_accuracies_are_recovered_without_labels():
    y_true, votes = simulate_votes()
    model = fitted(votes, np.full(len(y_true), -1), correlated=False)
    assert model.accuracies == pytest.approx(ACCURACIES, abs=0.02)
    assert model.flagged_share == pytest.approx(0.25, abs=0.02)


def test_correlated_labeling_functions_are_detected_and_downweighted():
    y_true, votes = simulate_votes()
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    gold_labels = np.where(np.arange(len(y_true)) % 4 == 0, y_true, -1)
    naive_model = fitted(votes, gold_labels, correlated=False)
    model = fitted(votes, gold_labels, correlated=True)
    assert naive_model.accuracies[4] > 0.8
    assert model.accuracies == pytest.approx([*ACCURACIES, 0.6, 0.6], abs=0.03)
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.1


def test_posterior_is_calibrated_and_outperforms_majority_vote(spark):
    y_true, votes = simulate_votes(8000)
    df = spark.createDataFrame(
        list(zip(y_true.tolist(), votes.tolist())), "truth int, votes array<int>"
    )
    model = fit_label_model(df, [F.col("votes")[i] for i in range(len(ACCURACIES))])
    posterior = np.array(
        [row[0] for row in df.select(model.posterior(F.col("votes"))).collect()]
    )
    majority_vote = (votes == FLAG).sum(axis=1) > (votes == CLEAR).sum(axis=1)
    assert (
        np.mean((posterior > 0.5) == y_true) > np.mean(majority_vote == y_true) + 0.02
    )
    assert y_true[posterior > 0.5].mean() == pytest.approx(
        posterior[posterior > 0.5].mean(), abs=0.04
    )

"""Weak supervision from labeler votes, without ground truth. Both steps use counts of distinct cases, not raw spans."""

from dataclasses import dataclass

import numpy as np

# Priors for labeler accuracy and for the fraction of candidates that are true spans, and the strength of both priors
# as a pseudo-count of spans.
PRIOR_ACCURACY = 0.9
PRIOR_RATE = 0.3
PRIOR_SPANS = 20.0

# Assume that labelers are no worse than chance and never perfect, and that a candidate with no votes is more likely
# false. Without these bounds, the true and false classes could swap (label switching).
ACCURACY_RANGE = (0.5, 0.999)
RATE_RANGE = (0.01, 0.4)


@dataclass(frozen=True)
class LabelModel:
    """Fitted per-labeler ``accuracies``, per-kind ``rates`` of true spans, and per-case ``posteriors``."""

    accuracies: np.ndarray
    rates: np.ndarray
    posteriors: np.ndarray


def estimate_labels(
    votes: np.ndarray,
    kinds: np.ndarray,
    known_labels: np.ndarray,
    counts: np.ndarray,
    max_iterations: int = 500,
) -> LabelModel:
    """Fit a label model by expectation-maximization, assuming independent labeler errors (Dawid and Skene, 1979).

    Each case occurs ``counts`` times. It has a row in ``votes`` (1 positive, -1 negative, 0 abstain), a one-hot row in
    ``kinds``, and an entry in ``known_labels`` (NaN if unlabeled).
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    rates = np.full(kinds.shape[1], PRIOR_RATE)
    for _ in range(max_iterations):
        inferred = _sigmoid(kinds @ _logit(rates) + votes @ _logit(accuracies))
        posteriors = np.where(np.isnan(known_labels), inferred, known_labels)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        previous_params = np.concatenate((accuracies, rates))
        accuracies = _smoothed_rate(
            expected_correct, counts @ (votes != 0), PRIOR_ACCURACY
        ).clip(*ACCURACY_RANGE)
        rates = _smoothed_rate(
            (counts * posteriors) @ kinds, counts @ kinds, PRIOR_RATE
        ).clip(*RATE_RANGE)
        if np.allclose(
            previous_params, np.concatenate((accuracies, rates)), rtol=0, atol=1e-9
        ):
            break
    return LabelModel(accuracies, rates, posteriors)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float = 0.01
) -> np.ndarray:
    """Fit a logistic regression to soft labels using Newton's method, and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max(initial=0.0)
        weights -= step / max(1.0, step_norm)
        if step_norm < 1e-8:
            break
    return weights


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + PRIOR_SPANS * prior) / (trials + PRIOR_SPANS)


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)

"""Naive reference implementations of the learning algorithms, used to verify the Spark jobs."""

import math
import re
from typing import NamedTuple

import numpy as np

from tests import tables
from tests.tables import N_FEATURES

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


class Sample(NamedTuple):
    key: int
    site: int
    label: float
    pairs: list[tuple[int, float]]


def samples(folder: str, dataset: str) -> list[Sample]:
    """Parse a dataset's lines and return the valid samples in file order."""
    valid_samples = []
    for row in tables.read(folder, "sample_lines"):
        label, *tokens = re.findall(r"\S+", row["line"], re.ASCII) or [""]
        if row["dataset"] != dataset or not re.fullmatch(_NUMBER_PATTERN, label):
            continue
        if all(
            re.fullmatch(f"[+-]?[0-9]+:{_NUMBER_PATTERN}", token) for token in tokens
        ):
            pairs = [
                (int(idx), float(value))
                for idx, value in (t.split(":") for t in tokens)
            ]
            if float(label) in (0, 1) and _is_valid_vector(pairs):
                valid_samples.append(
                    Sample(row["line_id"], row["site_id"], float(label), pairs)
                )
    return sorted(valid_samples)


def vectors(folder: str) -> dict[int, dict]:
    """Return the valid vectors keyed by id, each with its index-value ``pairs``."""
    vectors_by_id = {}
    for row in tables.read(folder, "patient_vectors"):
        if row["features"] is not None and None not in row["features"]:
            pairs = [(entry["idx"], entry["value"]) for entry in row["features"]]
            if _is_valid_vector(pairs):
                vectors_by_id[row["vector_id"]] = row | {"pairs": pairs}
    return vectors_by_id


def read_valid_feedback(folder: str) -> list[dict]:
    """Return deduplicated feedback with a 0/1 label, in event-time order."""
    feedback_by_id = {
        row["feedback_id"]: row for row in tables.read(folder, "physician_feedback")
    }
    labelled = [row for row in feedback_by_id.values() if row["label"] in (0, 1)]
    return sorted(labelled, key=lambda row: (row["given_at"], row["feedback_id"]))


def _is_valid_vector(pairs: list[tuple]) -> bool:
    return all(
        idx in range(N_FEATURES) and value is not None and math.isfinite(value)
        for idx, value in pairs
    )


def margin(weights: np.ndarray, pairs: list[tuple]) -> float:
    return math.fsum(weights[idx] * value for idx, value in pairs)


def probability(weights: np.ndarray, pairs: list[tuple]) -> float:
    return 1 / (1 + math.exp(min(-margin(weights, pairs), 709)))


def mean_loss(weights: np.ndarray, data: list[Sample]) -> float | None:
    losses = [
        np.logaddexp(0, (1 - 2 * s.label) * margin(weights, s.pairs)) for s in data
    ]
    return float(np.mean(losses)) if data else None


def sgd(
    data: list[Sample], eta: float = 0.01, mu: float = 0.0, start=None
) -> np.ndarray:
    """Run one epoch of SGD, applying L2 weight decay to all weights at every sample."""
    weights = np.zeros(N_FEATURES) if start is None else np.array(start)
    for sample in data:
        error = sample.label - probability(weights, sample.pairs)
        weights *= 1 - 2 * eta * mu
        for idx, value in sample.pairs:
            weights[idx] += eta * error * value
    return weights


def sgd_active_penalty(data: list[Sample], eta: float, mu: float) -> np.ndarray:
    weights = np.zeros(N_FEATURES)
    for sample in data:
        error = sample.label - probability(weights, sample.pairs)
        for idx, value in sample.pairs:
            weights[idx] += eta * error * value - mu / len(sample.pairs) * abs(
                weights[idx]
            )
    return weights


def gradient_descent(data: list[Sample], steps: int) -> np.ndarray:
    weights = np.zeros(N_FEATURES)
    for _ in range(steps):
        errors = [sample.label - probability(weights, sample.pairs) for sample in data]
        for sample, error in zip(data, errors):
            for idx, value in sample.pairs:
                weights[idx] += error * value / len(data)
    return weights


def fit_newton(data: list[Sample], mu: float) -> np.ndarray:
    """Minimise the L2-regularised mean loss with Newton's method, over the features in ``data``."""
    active_features = sorted({idx for sample in data for idx, _ in sample.pairs})
    feature_to_column = {idx: column for column, idx in enumerate(active_features)}
    signed_features = np.zeros((len(data), len(active_features)))
    for row, sample in zip(signed_features, data):
        for idx, value in sample.pairs:
            row[feature_to_column[idx]] += (1 - 2 * sample.label) * value

    def objective(coef: np.ndarray) -> float:
        return np.logaddexp(0, signed_features @ coef).mean() + mu * coef @ coef

    coef = np.zeros(len(active_features))
    for _ in range(500 if active_features else 0):
        error_probs = np.exp(-np.logaddexp(0, -signed_features @ coef))
        gradient = error_probs @ signed_features / len(data) + 2 * mu * coef
        hessian = (
            (signed_features.T * error_probs * (1 - error_probs))
            @ signed_features
            / len(data)
        )
        step = np.linalg.solve(
            hessian + 2 * mu * np.eye(len(active_features)), gradient
        )
        if gradient @ step < 1e-15:
            break
        while objective(coef - step) > objective(coef):
            step /= 2
        coef -= step
    weights = np.zeros(N_FEATURES)
    weights[active_features] = coef
    return weights


def auc(scores: list[tuple[float, float]]) -> float | None:
    """Compute ROC AUC from ``(label, score)`` tuples by pairwise comparison; ties count as half."""
    positives, negatives = (
        np.array([s for label, s in scores if label == y]) for y in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    return float(np.mean(np.sign(positives[:, None] - negatives) / 2 + 0.5))


def compute_ensemble_scores(
    members: list[np.ndarray], data: list[Sample]
) -> list[tuple[float, float]]:
    return [
        (
            s.label,
            round(sum(probability(w, s.pairs) for w in members) / len(members), 9),
        )
        for s in data
    ]


def simulate_online_learning(folder: str) -> tuple[list[tuple], dict[int, np.ndarray]]:
    """Replay messages in event-time order; return per-vector predictions and final site weights."""
    vectors_by_id = vectors(folder)
    steps = [
        (row["observed_at"], 0, key, row, None) for key, row in vectors_by_id.items()
    ]
    for feedback in read_valid_feedback(folder):
        row = vectors_by_id.get(feedback["vector_id"])
        if row and feedback["given_at"] >= row["observed_at"]:
            steps.append(
                (
                    feedback["given_at"],
                    1,
                    feedback["feedback_id"],
                    row,
                    feedback["label"],
                )
            )
    weights = {row["site_id"]: np.zeros(N_FEATURES) for row in vectors_by_id.values()}
    update_counts = dict.fromkeys(weights, 0)
    predictions = []
    for _, _, key, row, label in sorted(steps, key=lambda step: step[:3]):
        site = row["site_id"]
        if label is None:
            predictions.append(
                (
                    key,
                    site,
                    update_counts[site],
                    probability(weights[site], row["pairs"]),
                )
            )
        else:
            weights[site] = sgd(
                [Sample(key, site, label, row["pairs"])], start=weights[site]
            )
            update_counts[site] += 1
    return predictions, weights

"""Helpers for processing Arrow batches of samples as NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    exp_neg_abs = np.exp(-np.abs(margins))
    return np.where(margins >= 0, 1.0, exp_neg_abs) / (1.0 + exp_neg_abs)


def flatten_sparse_batch(
    batch: pa.RecordBatch, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Validate a batch and return its row lengths and flattened ``idx`` and ``value`` arrays."""
    idx, value = (
        batch[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("idx", "value")
    )
    if not ((idx >= 0) & (idx < n_features) & np.isfinite(value)).all():
        raise ValueError(
            f"samples need finite values at indices from 0 to {n_features - 1}"
        )
    if not set(batch["label"].unique().to_pylist()) <= {0, 1, None}:
        raise ValueError("labels must be 0 or 1")
    return batch["idx"].value_lengths().fill_null(0).to_numpy(), idx, value

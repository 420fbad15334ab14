"""Streaming SGD passes over ordered samples, holding one batch in memory at a time."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortflow.learning.tasks.arrays import Batches, flatten_sparse_batch, sigmoid

# A pass outputs two row types: models (non-null weights) and predictions.
PASS_OUTPUT_SCHEMA = pa.schema(
    {
        "model_id": pa.int64(),
        "eta": pa.float64(),
        "mu": pa.float64(),
        "n_seen": pa.int64(),
        "weights": pa.list_(pa.float64()),
        "sample_id": pa.int64(),
        "probability": pa.float64(),
    }
)

# Sparse features are packed into three binary columns, which Spark copies without decoding. The
# high 16 bits of the indices are stored separately because they are mostly zero and compress well.
PACKED_DTYPES = {"idx_low": np.uint16, "idx_high": np.int16, "values": np.float64}


class SgdLearner:
    """The mutable state of one model during an SGD pass.

    Weights are represented as ``scale * unscaled``. This reduces the L2 decay of all weights to one
    multiplication per sample, so an update's cost depends only on the sample's active features.
    """

    def __init__(self, model: dict):
        self.model_id = model["model_id"]
        self.eta = model["eta"]
        self.mu = model["mu"]
        self.n_seen = model["n_seen"]
        self.unscaled = np.array(model["weights"], dtype=np.float64)
        self.scale = 1.0

    def learn_l2(
        self, idx: np.ndarray, value: np.ndarray, label: float, is_unique: bool
    ) -> None:
        """Apply ``w = (1 - 2 * eta * mu) * w + eta * error * x``; faster for unique indices."""
        active_weights = self.unscaled[idx]
        step = self.eta * (label - self._probability(active_weights, value))
        self.scale *= 1.0 - 2.0 * self.eta * self.mu
        if not 1e-9 < abs(self.scale) < 1e9:
            self.unscaled *= self.scale
            active_weights *= self.scale
            self.scale = 1.0
        if is_unique:
            self.unscaled[idx] = active_weights + step / self.scale * value
        else:
            np.add.at(self.unscaled, idx, step / self.scale * value)

    def learn_active_abs(
        self, idx: np.ndarray, value: np.ndarray, label: float, is_unique: bool
    ) -> None:
        """Like :meth:`learn_l2`, but penalize each of the k entries in order by ``mu / k * |w|``."""
        weights = self.unscaled
        updates = self.eta * (label - self._probability(weights[idx], value)) * value
        for index, update in [(idx, updates)] if is_unique else zip(idx, updates):
            active_weights = weights[index]
            weights[index] = (
                active_weights
                + update
                - self.mu / max(len(idx), 1) * abs(active_weights)
            )

    def probabilities(
        self, lengths: np.ndarray, idx: np.ndarray, value: np.ndarray
    ) -> np.ndarray:
        """Predict probabilities for flattened sparse samples with the given row ``lengths``."""
        row_ids = np.arange(len(lengths)).repeat(lengths)
        return sigmoid(
            self.scale * np.bincount(row_ids, self.unscaled[idx] * value, len(lengths))
        )

    def model(self) -> dict:
        """Return the current model state as an output row."""
        row = {
            "model_id": self.model_id,
            "eta": self.eta,
            "mu": self.mu,
            "n_seen": self.n_seen,
        }
        return row | {"weights": self.scale * self.unscaled}

    def _probability(self, active_weights: np.ndarray, value: np.ndarray) -> float:
        margin = self.scale * float(active_weights.dot(value))
        return 1.0 / (1.0 + math.exp(-margin)) if margin > -709 else 0.0


PENALTIES = {"l2": SgdLearner.learn_l2, "active_abs": SgdLearner.learn_active_abs}


def pack_steps(batches: Batches) -> Batches:
    """Pack ``idx`` and ``value`` into the ``PACKED_DTYPES`` columns; invalid entries stay invalid."""
    for batch in batches:
        offsets = np.append(0, np.cumsum(batch["idx"].value_lengths().fill_null(0)))
        idx = (
            batch["idx"]
            .flatten()
            .cast(pa.int64())
            .fill_null(-1)
            .to_numpy()
            .clip(-1, 2**31 - 1)
        )
        value = batch["value"].flatten().to_numpy(zero_copy_only=False)
        packed = batch.drop_columns(["idx", "value"])
        for (name, dtype), flat in zip(PACKED_DTYPES.items(), (idx, idx >> 16, value)):
            buffers = pa.py_buffer(offsets * np.dtype(dtype).itemsize), pa.py_buffer(
                flat.astype(dtype)
            )
            column = pa.Array.from_buffers(
                pa.large_binary(), len(batch), [None, *buffers]
            )
            packed = packed.append_column(name, column.cast(pa.binary()))
        yield packed


def _unpack_steps(packed: pa.RecordBatch) -> pa.RecordBatch:
    byte_lengths = pc.binary_length(packed["values"]).fill_null(0).to_numpy()
    offsets = np.append(
        0, np.cumsum(byte_lengths // np.dtype(PACKED_DTYPES["values"]).itemsize)
    )
    idx_low, idx_high, value = (
        np.frombuffer(
            b"".join(packed[name].drop_null().to_numpy(zero_copy_only=False)), dtype
        )
        for name, dtype in PACKED_DTYPES.items()
    )
    steps = packed.drop_columns(list(PACKED_DTYPES))
    for name, flat in (
        ("idx", idx_high.astype(np.int32) << 16 | idx_low),
        ("value", value),
    ):
        steps = steps.append_column(name, pa.ListArray.from_arrays(offsets, flat))
    return steps


def run_sorted(batches: Batches, sgd: dict) -> Batches:
    """Run SGD over a stream of packed steps, yielding predictions and updated models.

    Rows must be grouped by model: the stored model row first, if any, then its steps in order.
    """
    learner = None
    update_fn = PENALTIES[sgd["penalty"]]
    for batch in filter(len, batches):
        rows = _unpack_steps(batch)
        model_ids = batch["model_id"].to_numpy()
        for start, end in _iter_run_bounds(model_ids):
            model_rows = rows.slice(start, end - start)
            if learner is None or learner.model_id != model_ids[start]:
                if learner is not None:
                    yield _model_to_batch(learner)
                learner = SgdLearner(_get_initial_model(model_rows, sgd))
            if steps := model_rows.slice(
                len(model_rows) - model_rows["weights"].null_count
            ):
                yield _run_batch(learner, update_fn, steps)
    if learner is not None:
        yield _model_to_batch(learner)


def _get_initial_model(rows: pa.RecordBatch, sgd: dict) -> dict:
    (first_row,) = rows.slice(0, 1).to_pylist()
    if first_row["weights"] is not None:
        return first_row
    return first_row | sgd | {"n_seen": 0, "weights": np.zeros(sgd["n_features"])}


def run_steps(model: dict, steps: pa.Table | None, penalty: str) -> pa.Table:
    """Run SGD on unpacked steps in ``position`` order; return predictions and the updated model."""
    learner = SgdLearner(model)
    update_fn = PENALTIES[penalty]
    output = []
    if steps is not None:
        sort_keys = steps.select(["position"]).flatten()
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        batches = steps.take(order).to_batches(max_chunksize=10_000)
        output = [
            _run_batch(learner, update_fn, batch) for batch in filter(len, batches)
        ]
    return pa.Table.from_batches([*output, _model_to_batch(learner)])


def _model_to_batch(learner: SgdLearner) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([learner.model()], PASS_OUTPUT_SCHEMA)


def _iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and end offsets of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)])


def _run_batch(
    learner: SgdLearner, update_fn: Callable, steps: pa.RecordBatch
) -> pa.RecordBatch:
    """Train on the labelled ``steps`` in order and return predictions for the unlabelled ones.

    Consecutive unlabelled steps are scored in one vectorized call.
    """
    lengths, idx, value = flatten_sparse_batch(steps, len(learner.unscaled))
    offsets = [0, *np.cumsum(lengths).tolist()]
    samples = list(
        zip(steps["label"].to_pylist(), iter_sparse_rows(lengths, idx, value))
    )
    is_unlabelled = steps["label"].is_null().to_numpy(zero_copy_only=False)
    probability = np.zeros(len(steps))
    n_seen = np.zeros(len(steps), np.int64)
    for start, end in _iter_run_bounds(is_unlabelled):
        if is_unlabelled[start]:
            run = slice(offsets[start], offsets[end])
            probability[start:end] = learner.probabilities(
                lengths[start:end], idx[run], value[run]
            )
            n_seen[start:end] = learner.n_seen
        else:
            for label, (sample_idx, sample_value, is_unique) in samples[start:end]:
                update_fn(learner, sample_idx, sample_value, label, is_unique)
            learner.n_seen += end - start
    columns = {
        field.name: pa.nulls(len(steps), field.type) for field in PASS_OUTPUT_SCHEMA
    }
    columns.update(
        model_id=pa.repeat(pa.scalar(learner.model_id, pa.int64()), len(steps)),
        n_seen=n_seen,
        sample_id=steps["sample_id"],
        probability=probability,
    )
    return pa.record_batch(columns, schema=PASS_OUTPUT_SCHEMA).filter(is_unlabelled)


def iter_sparse_rows(
    lengths: np.ndarray, idx: np.ndarray, value: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield each row's indices, values and a flag for strictly increasing (hence unique) indices."""
    idx = idx.astype(np.intp)
    row_ids = np.repeat(np.arange(len(lengths)), lengths)
    non_increasing = (row_ids[1:] == row_ids[:-1]) & (idx[1:] <= idx[:-1])
    is_increasing = (
        np.bincount(row_ids[1:][non_increasing], minlength=len(lengths)) == 0
    )
    ends = np.cumsum(lengths).tolist()
    for start, end, is_unique in zip([0, *ends], ends, is_increasing.tolist()):
        yield idx[start:end], value[start:end], is_unique

"""Per-partition aggregation of losses, gradients and weight updates."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortflow.learning.tasks.arrays import Batches, flatten_sparse_batch, sigmoid
from cohortflow.learning.tasks.passes import PENALTIES, SgdLearner, iter_sparse_rows

# Samples with a value above this magnitude are outliers. Training to convergence applies a barrier
# to them. Sharded SGD scales them down to this magnitude, or one update would undo all the others.
OUTLIER_THRESHOLD = 10.0

# Derivatives use samples scaled down to this magnitude, since squaring them could overflow.
# The objective and its duality gap always use the original values.
_MAX_FEATURE_MAGNITUDE = 1e15

# Outliers with more entries are never collected to the driver, which bounds the collected row size.
_MAX_OUTLIER_ENTRIES = 1024

# Small enough for a block's working arrays to fit in the CPU cache.
_BLOCK_ROWS = 2048


class SampleBlock(NamedTuple):
    """A block of samples in flat arrays, transferred between the JVM and Python as raw bytes.

    ``peak`` is each sample's maximum absolute value. ``members`` is a flattened, row-major mask of
    shape (models, samples) that marks each model's training samples.
    """

    lengths: np.ndarray
    idx: np.ndarray
    value: np.ndarray
    label: np.ndarray
    peak: np.ndarray
    members: np.ndarray

    def used_by(self, model_id: int) -> np.ndarray:
        """Return a mask of the training samples for ``model_id``."""
        return self.members.reshape(-1, len(self.label))[model_id]

    def shrink_to(self, limit: float) -> np.ndarray:
        """Return per-sample scale factors, at most 1, that cap ``peak`` at ``limit``."""
        return limit / np.maximum(self.peak, limit)

    def walls(self, threshold: float) -> np.ndarray:
        """Return a mask of the outliers above ``threshold`` that are short enough to collect."""
        return (self.peak > threshold) & (self.lengths <= _MAX_OUTLIER_ENTRIES)


_BLOCK_DTYPES = (np.int32, np.int32, np.float64, np.float64, np.float64, np.bool_)


class EvaluationRequest(NamedTuple):
    """A request for the loss and gradient at ``weights``, or for the Hessian times ``direction``.

    Without a ``barrier``, outliers count in the objective and duality gap but not the derivatives.
    The Hessian diagonal excludes collected outliers above ``held_above``, which the driver handles.
    """

    weights: np.ndarray
    barrier: float | None
    direction: np.ndarray | None = None
    held_above: float = math.inf


class _SparseMatrix:
    """A sparse matrix with one row per sample in a block, scaled by ``row_scale``."""

    def __init__(self, block: SampleBlock, row_scale: np.ndarray):
        self._lengths = block.lengths.astype(np.intp)
        self._filled = block.lengths > 0
        self._starts = (np.cumsum(self._lengths) - self._lengths)[self._filled]
        self._idx, self._value = block.idx.astype(np.intp), row_scale.repeat(
            self._lengths
        )
        self._value *= block.value

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self._lengths))
        terms = weights.take(self._idx)
        terms *= self._value
        sums[self._filled] = np.add.reduceat(terms, self._starts)
        return sums

    def column_sums(
        self, row_weights: np.ndarray, width: int, power: int = 1
    ) -> np.ndarray:
        terms = row_weights.repeat(self._lengths)
        for _ in range(power):
            terms *= self._value
        return np.bincount(self._idx, terms, width)


def pack_blocks(batches: Batches, n_models: int, n_features: int) -> Batches:
    """Pack samples into rows that each hold one serialized :class:`SampleBlock`."""
    # Each block requires a dense sum over all features, so wider models use larger blocks.
    size = max(_BLOCK_ROWS, n_features // 8)
    for batch in (
        source.slice(start, size)
        for source in batches
        for start in range(0, len(source), size)
    ):
        if batch["label"].null_count:
            raise ValueError("labels must be 0 or 1")
        lengths, idx, value = flatten_sparse_batch(batch, n_features)
        row_ids = np.arange(len(batch))
        peak = np.zeros(len(batch))
        members = np.zeros((n_models, len(batch)), bool)
        np.maximum.at(peak, row_ids.repeat(lengths), np.abs(value))
        model_ids = batch["members"]
        members[
            model_ids.flatten().to_numpy(), row_ids.repeat(model_ids.value_lengths())
        ] = True
        arrays = (lengths, idx, value, batch["label"].to_numpy(), peak, members)
        columns = [
            [array.astype(dtype).tobytes()]
            for array, dtype in zip(arrays, _BLOCK_DTYPES)
        ]
        yield pa.record_batch(columns, names=SampleBlock._fields)


def _unpack_blocks(batches: Batches) -> Iterator[SampleBlock]:
    return (
        SampleBlock(
            *(
                np.frombuffer(cell.as_buffer(), dtype)
                for cell, dtype in zip(row, _BLOCK_DTYPES)
            )
        )
        for batch in batches
        for row in zip(*batch.columns)
    )


def list_walls(batches: Batches) -> Batches:
    """Yield the outliers in a partition of blocks, signed and scaled as for the derivatives."""
    for block in _unpack_blocks(batches):
        if (is_outlier := block.walls(OUTLIER_THRESHOLD)).any():
            offsets = np.append(0, np.cumsum(block.lengths))
            row_scale = (1 - 2 * block.label) * block.shrink_to(_MAX_FEATURE_MAGNITUDE)
            columns = {
                "peak": block.peak,
                "idx": pa.ListArray.from_arrays(offsets, block.idx),
                "value": pa.ListArray.from_arrays(
                    offsets, block.value * row_scale.repeat(block.lengths)
                ),
            }
            members = block.members.reshape(-1, len(is_outlier)).T[is_outlier].tolist()
            yield pa.record_batch(columns).filter(is_outlier).append_column(
                "members", pa.array(members)
            )


def reduce_partition(
    batches: Batches, reduce: Callable[[Iterator[SampleBlock]], np.ndarray]
) -> Batches:
    """Apply ``reduce`` to a partition of blocks and yield the result as one binary row."""
    yield pa.record_batch({"total": [reduce(_unpack_blocks(batches)).tobytes()]})


def add_totals(partials: pa.Table) -> pa.Table:
    """Sum a small table of partial aggregates from :func:`reduce_partition`."""
    total = sum(
        np.frombuffer(partial) for partial in sorted(partials["total"].to_pylist())
    )
    return pa.table({"total": [total.tobytes()]})


def loss_and_gradient(blocks: Iterator[SampleBlock], weights: np.ndarray) -> np.ndarray:
    """Return the sample count, total loss and gradient, concatenated into one array."""
    totals = np.zeros(2 + len(weights))
    for block in blocks:
        signed_matrix = _SparseMatrix(block, 1 - 2 * block.label)
        neg_margins = signed_matrix.times(weights)
        totals[:2] += len(neg_margins), np.logaddexp(0.0, neg_margins).sum()
        totals[2:] += signed_matrix.column_sums(sigmoid(neg_margins), len(weights))
    return totals


def answer_probes(
    blocks: Iterator[SampleBlock], probes: dict[int, EvaluationRequest], width: int
) -> np.ndarray:
    """Return each model's count, loss, loss with barrier, duality gap, gradient and Hessian diagonal.

    Requests with a direction get only the count and the Hessian-vector product in the gradient slot.
    """
    result = np.zeros((len(probes), 4 + 2 * width))
    for block in blocks:
        scale = block.shrink_to(_MAX_FEATURE_MAGNITUDE)
        signed_matrix = _SparseMatrix(block, (1 - 2 * block.label) * scale)
        for totals, (model_id, request) in zip(result, probes.items()):
            mask = block.used_by(model_id)
            neg_margins = signed_matrix.times(request.weights)
            smoothed_loss, slope, curvature = softplus_with_barrier(
                neg_margins, block.peak > OUTLIER_THRESHOLD, request.barrier
            )
            grad_or_hvp, hessian_diagonal = np.split(totals[4:], 2)
            totals[0] += mask.sum()
            if request.direction is not None:
                grad_or_hvp += signed_matrix.column_sums(
                    mask * curvature * signed_matrix.times(request.direction), width
                )
                continue
            with np.errstate(over="ignore"):
                loss = np.logaddexp(0.0, neg_margins / scale)
            duality_gap = loss - slope * neg_margins - _binary_entropy(slope * scale)
            totals[1:4] += (
                loss[mask].sum(),
                smoothed_loss[mask].sum(),
                duality_gap[mask].sum(),
            )
            grad_or_hvp += signed_matrix.column_sums(mask * slope, width)
            diagonal_mask = mask & ~block.walls(request.held_above)
            hessian_diagonal += signed_matrix.column_sums(
                diagonal_mask * curvature, width, power=2
            )
    return result


def softplus_with_barrier(
    neg_margins: np.ndarray, is_outlier: np.ndarray, barrier_weight: float | None
) -> np.ndarray:
    """Return ``softplus(m)`` and two derivatives, blending in ``-log softplus(-m)`` for outliers."""
    loss = np.logaddexp(0.0, neg_margins)
    error_probability = -np.expm1(-loss)
    result = np.array([loss, error_probability, error_probability * np.exp(-loss)])
    if barrier_weight is None or not is_outlier.any():
        return result * ~is_outlier
    # For samples misclassified beyond this margin, the barrier is linear up to rounding error.
    clipped = np.minimum(neg_margins[is_outlier], 30.0)
    slack = np.logaddexp(0.0, -clipped)
    slope = -np.expm1(-slack) / slack
    barrier = [
        neg_margins[is_outlier] - clipped - np.log(slack),
        slope,
        slope * np.abs(slope - np.exp(-slack)),
    ]
    result[:, is_outlier] += barrier_weight * (barrier - result[:, is_outlier])
    return result


def _binary_entropy(probability: np.ndarray) -> np.ndarray:
    probability = probability.clip(1e-300, 1 - 1e-16)
    return -probability * np.log(probability) - (1 - probability) * np.log1p(
        -probability
    )


def shard_moves(
    blocks: Iterator[SampleBlock], weights: np.ndarray, sgd: dict
) -> np.ndarray:
    """Run one SGD pass on a shard; return each model's sample count and count-weighted update."""
    initial_models = [
        sgd | {"model_id": k, "n_seen": 0, "weights": row}
        for k, row in enumerate(weights)
    ]
    learners = [SgdLearner(model) for model in initial_models]
    update_fn = PENALTIES[sgd["penalty"]]
    for block in blocks:
        scaled_values = block.value * block.shrink_to(OUTLIER_THRESHOLD).repeat(
            block.lengths
        )
        rows = list(iter_sparse_rows(block.lengths, block.idx, scaled_values))
        for learner in learners:
            for row_id in np.flatnonzero(block.used_by(learner.model_id)):
                idx, value, is_unique = rows[row_id]
                update_fn(learner, idx, value, block.label[row_id], is_unique)
                learner.n_seen += 1
    n_seen = np.array([[learner.n_seen] for learner in learners])
    final_weights = np.array([learner.model()["weights"] for learner in learners])
    return np.hstack([n_seen, n_seen * (final_weights - weights)])


def losses_along(
    blocks: Iterator[SampleBlock],
    weights: np.ndarray,
    moves: np.ndarray,
    strides: np.ndarray,
) -> np.ndarray:
    """Return each model's total loss at each step size in ``strides`` along its update direction."""
    result = np.zeros((len(weights), len(strides)))
    for block in blocks:
        signed_matrix = _SparseMatrix(
            block, (1 - 2 * block.label) * block.shrink_to(OUTLIER_THRESHOLD)
        )
        for model_id, totals in enumerate(result):
            neg_margins = signed_matrix.times(weights[model_id]) + np.outer(
                strides, signed_matrix.times(moves[model_id])
            )
            totals += np.logaddexp(0.0, neg_margins) @ block.used_by(model_id)
    return result

"""Helpers for iterating over Arrow batches and converting them to NumPy."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def iter_text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over the UTF-8 bytes of each text, treating null as empty."""
    return (text.as_py() or b"" for text in column.cast(pa.large_binary()))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list boundary offsets."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix, one row per list."""
    return flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def split_batches(batches: Iterable[pa.RecordBatch], size: int) -> Batches:
    """Split each batch into slices of at most ``size`` rows."""
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def probe_partition(
    batches: Batches, build_index: Callable[[pa.Table], Callable]
) -> Batches:
    """Index the build side of one ``tile`` at a time and probe it with its ``visiting`` rows."""
    for _, runs in groupby(
        _split_by_tile_and_side(batches), key=lambda run: run["tile"][0].as_py()
    ):
        build_batches, probe = [], None
        for run in runs:
            if not run["visiting"][0].as_py():
                build_batches.append(run)
            elif build_batches:
                probe = probe or build_index(pa.Table.from_batches(build_batches))
                yield from probe(run)


def _split_by_tile_and_side(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        tile = batch["tile"].to_numpy()
        is_probe = batch["visiting"].to_numpy(False)
        boundaries = (
            np.flatnonzero((tile[1:] != tile[:-1]) | (is_probe[1:] != is_probe[:-1]))
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)

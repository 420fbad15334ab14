"""Compare the compressed sizes of text windows under two Zstandard dictionaries.

Zstandard matches any substring, so a dictionary containing a toxic word also compresses harmless
words that share a substring with it. To avoid this, each byte is first encoded as a four-byte hash
of the word prefix ending at that byte. A match must then start at a word boundary, and it saves
several whole bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from cohortflow.llm.tasks.batches import Batches, split_batches, iter_text_bytes
from cohortflow.llm.tasks.hashing import prefix_hashes, iter_text_chunks

# Text window size and the cap on per-window compression gain, both in bytes.
WINDOW = 64
MAX_GAIN = 16

# Cap segment counts per text: further repeats reflect that text rather than its class.
_MAX_COUNT_PER_TEXT = 3

# Zero padding keeps each window compressible, so Zstandard never falls back to a raw block.
_PADDING = 6

# Zstandard sizes its match table from the dictionary size; pad by this factor to avoid evictions.
_DICTIONARY_ROOM = 16


def _iter_prefix_hashes(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return map(
        prefix_hashes, iter_text_chunks(text.decode(errors="replace").lower().encode())
    )


def count_segments(batches: Batches) -> Batches:
    """Count occurrences of each dictionary ``segment`` by ``label`` and ``fold``.

    A segment is two consecutive prefix hashes (eight bytes) representing a word or word prefix.
    """
    for batch in split_batches(batches, 1024):
        segments, counts = zip(*map(_count_segments, iter_text_bytes(batch["text"])))
        row_indices = np.arange(len(batch)).repeat(
            [len(row_segments) for row_segments in segments]
        )
        keys = {name: batch[name].take(row_indices) for name in ("label", "fold")}
        keys["segment"] = np.concatenate(segments)
        table = pa.table(
            keys | {"count": np.concatenate(counts).clip(max=_MAX_COUNT_PER_TEXT)}
        )
        sums = table.group_by(list(keys), use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from sums.rename_columns({"count_sum": "count"}).to_batches()


def _count_segments(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    segments = [np.empty(0, np.int64)]
    for hashes, word_starts in _iter_prefix_hashes(text):
        pairs = np.stack([np.roll(hashes, 1), hashes], axis=1).view(np.int64)
        segments.append(np.delete(pairs, word_starts))
    return np.unique(np.concatenate(segments), return_counts=True)


class DictionaryPair:
    """A pair of compressors, one using a non-toxic dictionary and the other a toxic dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self._ordinary = _build_compressor(ordinary)
        self._toxic = _build_compressor(toxic)

    def profile(self, text: bytes) -> np.ndarray:
        """Count the windows where the toxic dictionary saves at least ``i`` more bytes, per ``i``.

        Element 0 is the total number of windows in ``text``.
        """
        counts = np.zeros(MAX_GAIN + 1, np.int64)
        for hashes, _ in _iter_prefix_hashes(text):
            windows = _split_windows(hashes)
            gains = _lengths(self._ordinary, windows) - _lengths(self._toxic, windows)
            counts += np.bincount(gains.clip(0, MAX_GAIN), minlength=len(counts))
        return counts[::-1].cumsum()[::-1]


def compute_compression_profiles(
    column: pa.Array, folds: pa.Array, pairs: Sequence[tuple[bytes, bytes]]
) -> pa.Array:
    """Compute each text's compression profile using the dictionary pair for its fold."""
    compressors = [DictionaryPair(*pair) for pair in pairs]
    rows = zip(iter_text_bytes(column), folds.to_pylist())
    return pa.array(
        [compressors[fold].profile(text) for text, fold in rows], pa.list_(pa.int64())
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        min_match=7,
        target_length=1,
        hash_log=18,
        window_log=21,
    )
    padded = (content + b"\xff" * 16).rjust(_DICTIONARY_ROOM * len(content), b"\xff")
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _split_windows(hashes: np.ndarray) -> list[bytes]:
    """Split into windows that overlap by one hash, so no segment is lost at a window boundary."""
    n_windows = -(-len(hashes) // WINDOW)
    padded = np.zeros(n_windows * WINDOW + 1, np.uint32)
    padded[: len(hashes)] = hashes
    windows = np.zeros((n_windows, WINDOW + 1 + _PADDING), np.uint32)
    windows[:, :WINDOW] = padded[:-1].reshape(n_windows, WINDOW)
    windows[:, WINDOW] = padded[WINDOW::WINDOW]
    return windows.view(f"V{windows[0].nbytes}").ravel().tolist()


def _lengths(compressor: zstandard.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )

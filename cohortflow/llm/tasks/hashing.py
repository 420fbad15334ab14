"""Vectorised word hashing that avoids a per-word Python loop."""

import re
from collections.abc import Iterator

import numpy as np

_SPACE, _LETTER, _SYMBOL = range(3)

# Hash texts in chunks of about this many bytes to bound memory use on long texts.
_CHUNK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _classify_byte(byte: bytes) -> int:
    return (
        _SPACE
        if byte.isspace()
        else _LETTER if byte.isalnum() or byte > b"\x7f" else _SYMBOL
    )


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.int8
)
_LETTERS_ONLY = bytes(
    byte if _BYTE_CLASSES[byte] == _LETTER else 0x20 for byte in range(256)
)

# Tabulation hashing: one random value for each byte value at each position in a word.
_HASH_POSITIONS = 64
_BYTE_HASH_TABLE = mix64(
    np.arange(1, _HASH_POSITIONS * 256 + 1, dtype=np.uint64) * GOLDEN_GAMMA
).astype(np.uint32)


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Split ``text`` at whitespace into chunks of about ``_CHUNK_BYTES`` bytes."""
    start = 0
    while start < len(text):
        whitespace = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = whitespace.end() if whitespace else len(text)
        yield text[start:end]
        start = end


def token_hashes(text: bytes) -> np.ndarray:
    """Return a 32-bit hash for each run of alphanumeric characters and each run of symbols."""
    hashes = [np.empty(0, np.uint32)]
    for chunk in iter_text_chunks(text):
        data = np.frombuffer(chunk, np.uint8)
        byte_classes = _BYTE_CLASSES.take(data)
        starts, lengths = _find_runs(byte_classes[1:] != byte_classes[:-1])
        sums = np.add.reduceat(
            _positional_hashes(data, starts, lengths), starts, dtype=np.uint32
        )
        hashes.append(sums[byte_classes[starts] != _SPACE])
    return np.concatenate(hashes)


def prefix_hashes(stretch: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of the word prefix ending at each byte, and the word start offsets.

    Words consist of letters and digits. The hash at the byte after a word represents the full word.
    """
    data = np.frombuffer(stretch.translate(_LETTERS_ONLY) + b" ", np.uint8)
    starts, lengths = _find_runs(data[:-1] == 0x20)
    byte_hashes = _positional_hashes(data, starts, lengths)
    sums = byte_hashes.cumsum(dtype=np.uint32)
    return sums - (sums[starts] - byte_hashes[starts]).repeat(lengths), starts


def _find_runs(is_run_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate(
        [[0], np.flatnonzero(is_run_end) + 1, [len(is_run_end) + 1]]
    )
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _positional_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    positions = (np.arange(len(data)) - starts.repeat(lengths)) & (_HASH_POSITIONS - 1)
    return _BYTE_HASH_TABLE.take((positions << 8) | data)

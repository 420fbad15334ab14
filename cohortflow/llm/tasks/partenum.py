"""Shingling, PartEnum signatures and exact verification for set-similarity joins."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from cohortflow.llm.tasks.batches import Batches, flatten_lists, iter_text_bytes
from cohortflow.llm.tasks.hashing import GOLDEN_GAMMA, mix64

# Each part of the domain has this many sub-parts, and a signature covers all of them but one.
_SUBPARTS = 3

# Band b holds the pairs whose smaller set has over 2**(b-1) and at most 2**b shingles.
_LOWEST_BAND = 8

# Sentinel frequency for signatures that cover no shingles, which are not worth counting.
_EMPTY_SENTINEL = np.iinfo(np.int64).max

SET_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "centrality": pa.float64(),
        "signatures": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for ``width``-word shingle sets, with counters split across ``shards``."""

    threshold: Fraction
    width: int
    shards: int = 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of ``text``.

        A non-blank text with fewer than ``width`` words produces a single shingle.
        """
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.width, len(words))
        n_shingles = len(words) - width + 1
        hashes = words[:n_shingles]
        for shift in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + words[shift : shift + n_shingles]
        hashes = np.sort(mix64(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield (band, maximum Hamming distance) for each size band where a set can match."""
        if not size:
            return
        own_band = _size_band(size)
        min_band = _size_band(math.ceil(size * self.threshold))
        distance_ratio = (1 - self.threshold) / (1 + self.threshold)
        for band in range(min_band, own_band + 1):
            max_match_size = size // self.threshold if band == own_band else 1 << band
            yield band, math.floor((size + max_match_size) * distance_ratio)

    def signatures(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of signatures per part, and a mask of those that cover any shingle.

        Changing all of a part's signatures requires two differences in that part. The number of
        parts exceeds half the maximum Hamming distance between similar sets in the band.
        """
        n_parts = int(0.75 * (1 << band) * (1 / float(self.threshold) - 1)) + 1
        sums = np.zeros(n_parts * _SUBPARTS, np.uint64)
        np.add.at(sums, (shingles % np.uint64(len(sums))).astype(np.intp), shingles)
        salts = (
            np.arange(len(sums), dtype=np.uint64) + np.uint64(band << 48)
        ) * GOLDEN_GAMMA
        sums = sums.reshape(_SUBPARTS, n_parts)
        subset_sums = sums.sum(axis=0) - sums
        return (
            mix64(subset_sums + salts.reshape(sums.shape)).view(np.int64).T,
            subset_sums.T != 0,
        )

    def count_block(self, block: pa.Table) -> pa.Table:
        """Count a block's signatures by counter key, returning one row per ``shard``."""
        all_signatures = [np.empty(0, np.int64)]
        for shingles in map(self.shingles, iter_text_bytes(block["text"])):
            for band, _ in self.bands(len(shingles)):
                signatures, nonempty = self.signatures(shingles, band)
                all_signatures.append(signatures[nonempty])
        keys, counts = np.unique(
            self._counters(np.concatenate(all_signatures)), return_counts=True
        )
        shards, starts = np.unique(keys >> 32, return_index=True)
        offsets = np.append(starts, len(keys))
        return pa.table(
            {
                "shard": shards,
                "block": np.full(len(shards), block["block"][0].as_py()),
                "counters": pa.ListArray.from_arrays(offsets, keys.astype(np.int32)),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )

    def describe_block(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        """Return each text's set size, centrality, rarest signatures and shingles.

        The signatures and shingles are null for texts that cannot have a match.
        """
        totals = totals.sort_by("shard")
        low_bits, offsets = flatten_lists(totals["counters"])
        high_bits = totals["shard"].to_numpy().repeat(np.diff(offsets))
        shared_keys = np.append(
            high_bits << 32 | low_bits.view(np.uint32), _EMPTY_SENTINEL
        )
        counts = np.append(flatten_lists(totals["counts"])[0], 1)
        rows = []
        for node, text in zip(
            block["node"].to_pylist(), iter_text_bytes(block["text"])
        ):
            shingles = self.shingles(text)
            prefix = []
            centrality = 0.0
            for band, max_distance in self.bands(len(shingles)):
                signatures, nonempty = self.signatures(shingles, band)
                keys = self._counters(signatures[nonempty])
                pos = shared_keys.searchsorted(keys)
                frequency = np.full(signatures.shape, _EMPTY_SENTINEL)
                frequency[nonempty] = key_counts = np.where(
                    shared_keys[pos] == keys, counts[pos], 1
                )
                prefix += select_rarest_signatures(
                    signatures, frequency, max_distance
                ).tolist()
                centrality = np.log(key_counts).mean()
            list_fields = (prefix, shingles.view(np.int64)) if prefix else (None, None)
            rows.append(
                dict(
                    zip(
                        SET_SCHEMA.names,
                        (node, len(shingles), centrality, *list_fields),
                    )
                )
            )
        return pa.Table.from_pylist(rows, SET_SCHEMA)

    def _counters(self, signatures: np.ndarray) -> np.ndarray:
        """Return counter keys (shard plus low 32 bits). Collisions only overestimate frequency."""
        return (signatures >> 32) % self.shards << 32 | signatures & 0xFFFFFFFF


def _size_band(size: int) -> int:
    return max(_LOWEST_BAND, (size - 1).bit_length())


def total_counts(shard: pa.Table) -> pa.Table:
    """Return the corpus-wide totals of each block's counters, keeping only totals above one."""
    keys, offsets = flatten_lists(shard["counters"])
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, flatten_lists(shard["counts"])[0]).clip(
        max=2**31 - 1
    )[inverse]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = shared_indices.searchsorted(offsets)
    return pa.table(
        {
            "shard": shard["shard"],
            "block": shard["block"],
            "counters": pa.ListArray.from_arrays(offsets, keys[shared_indices]),
            "counts": pa.ListArray.from_arrays(
                offsets, totals[shared_indices].astype(np.int32)
            ),
        }
    )


def select_rarest_signatures(
    signatures: np.ndarray, frequency: np.ndarray, max_distance: int
) -> np.ndarray:
    """Apply a prefix filter to the signatures, dropping those that occur only once.

    The prefix is the shortest rarest-first run that ``max_distance`` differences cannot change
    entirely. Changing some signature of a part takes one difference, and changing all takes two.
    The rarest signature that two similar sets share is therefore in both prefixes.
    """
    unique = frequency == 1
    if (
        np.count_nonzero(unique.any(axis=1)) + np.count_nonzero(unique.all(axis=1))
        > max_distance
    ):
        return np.empty(0, np.int64)
    ranks = (
        np.lexsort([signatures.ravel(), frequency.ravel()])
        .argsort()
        .reshape(signatures.shape)
    )
    max_rank = np.sort(np.concatenate([ranks.min(axis=1), ranks.max(axis=1)]))[
        max_distance
    ]
    return signatures[(ranks <= max_rank) & ~unique]


class SetTile:
    """Index of one tile's shingle sets, each in a known connected component (``family``).

    A query set gets one edge to each component that contains a similar set. Those components are
    then merged, so there are never more edges than sets.
    """

    def __init__(self, index_rows: pa.Table, threshold: Fraction):
        self._threshold = threshold
        self._nodes = index_rows["node"].to_pylist()
        self._families = index_rows["family"].to_numpy().copy()
        self._sets = _sets(index_rows)
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._bits = 64 * math.ceil(self._sizes.mean() / 8)
        self._parities = np.stack([self._parity(shingles) for shingles in self._sets])

    def __call__(self, query_rows: pa.RecordBatch) -> Batches:
        edges = [
            (node, self._nodes[match_index])
            for node, shingles in zip(query_rows["node"].to_pylist(), _sets(query_rows))
            for match_index in self._link(shingles)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    def _link(self, shingles: np.ndarray) -> list[int]:
        # The Hamming distance between parity bitmaps is a lower bound on that between the sets.
        bounds = np.bitwise_count(self._parities ^ self._parity(shingles)).sum(
            1, dtype=np.int64
        )
        candidates = np.flatnonzero(self._close(bounds, self._sizes + len(shingles)))
        candidates = candidates[bounds[candidates].argsort()]
        matches = []
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            other = self._sets[candidate]
            is_shared = (
                other.take(other.searchsorted(shingles), mode="clip") == shingles
            )
            total_size = len(other) + len(shingles)
            if self._close(total_size - 2 * np.count_nonzero(is_shared), total_size):
                matches.append(candidate)
                candidates = candidates[
                    self._families[candidates] != self._families[candidate]
                ]
        if len(matches) > 1:
            components = self._families[matches]
            self._families[np.isin(self._families, components)] = components[0]
        return matches

    def _close(
        self, distance: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold given two sets' Hamming distance and summed sizes."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return distance * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def _parity(self, shingles: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            (shingles % np.uint64(self._bits)).astype(np.intp), None, self._bits
        )
        return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)


def _sets(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    shingles, offsets = flatten_lists(rows["shingles"])
    return np.split(shingles.view(np.uint64), offsets[1:-1])

"""Order MinHash fingerprints (Marçais et al., "Locality-sensitive hashing for the edit distance").

A text is represented as a sequence of k-mers, here ``k`` consecutive words. Duplicate k-mers are
numbered by occurrence to account for repetition. Each of several orderings selects its smallest
numbered k-mers, which are sorted by text position and hashed as a tuple. Two texts match on a tuple
only if they share those k-mers *in the same order*, which plain MinHash cannot detect.

The orderings are rotations of one hash: ordering ``j`` starts at the ``j``-th of evenly spaced
points on the hash ring. Each is a uniformly random permutation of the k-mers, and all share a
single sort. Only row-level built-in expressions are used, with no Python UDFs or shuffles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortflow.llm.corpus import WORD_PATTERN
from cohortflow.llm.expressions import count_below, let

# Pack a k-mer's hash (high bits) and position (low bits) into one long so they sort together.
_POSITION_MASK = 2**32 - 1
_TUPLE_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint scheme with ``n_tuples`` tuples of ``tuple_length`` k-mers of ``k`` words."""

    k: int = 5
    tuple_length: int = 2
    n_tuples: int = 64

    def __post_init__(self):
        if min(self.k, self.tuple_length, self.n_tuples) < 1:
            raise ValueError("k, tuple_length and n_tuples must be positive")

    def fingerprint(self, text: Column) -> Column:
        """Fingerprint the full text as eight hex digits per tuple, in O(n log n) for n words.

        The result is case-sensitive and treats all ASCII whitespace alike. A text of fewer than
        ``k`` words is one k-mer. Null, empty and blank texts have the same fingerprint.
        """
        words = regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)
        return let(let(words, self._kmers), self._tuples)

    def _kmers(self, words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - self.k + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(F.slice(words, start, self.k)))

    def _tuples(self, kmers: Column) -> Column:
        ring_offsets = [
            ((j << 32) // self.n_tuples << 32) - 2**63 for j in range(self.n_tuples)
        ]
        points = array(*[lit(point).cast("long") for point in ring_offsets])

        def hash_tuple(ring: Column, start: Column) -> Column:
            smallest = [
                ring[(start + offset) % size(ring)]
                for offset in range(self.tuple_length)
            ]
            positions = sort_array(array(*map(_unpack_position, smallest)))
            hashed = xxhash64(transform(positions, lambda position: kmers[position]))
            return lpad(F.hex(shiftrightunsigned(hashed, 32)), _TUPLE_DIGITS, "0")

        def hash_all_tuples(ring: Column) -> Column:
            starts = transform(points, lambda point: count_below(ring, point))
            return transform(starts, lambda start: hash_tuple(ring, start))

        ring = sort_array(
            let(sort_array(transform(kmers, _pack)), _rehash_repeated_kmers)
        )
        return lower(array_join(let(ring, hash_all_tuples), ""))


def fingerprint_documents(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from each document's text.

    Rows are processed independently, so null ids and duplicate rows are preserved. Empty input
    returns an empty result.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint(col("text")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples in two fingerprints, or null if either is null.

    Both fingerprints must use the same scheme.
    """

    def split_tuples(fingerprint: Column) -> Column:
        return regexp_extract_all(fingerprint, lit(f".{{{_TUPLE_DIGITS}}}"), 0)

    matches = zip_with(split_tuples(left), split_tuples(right), lambda x, y: x == y)
    return let(
        matches,
        lambda flags: array_size(array_remove(flags, False)) / array_size(flags),
    )


def _rehash_repeated_kmers(ascending: Column) -> Column:
    """Rehash duplicate k-mers with their occurrence number; the first occurrence keeps its hash."""

    def rehash_if_repeated(packed: Column, index: Column) -> Column:
        occurrence = index - count_below(ascending, _unpack_hash(packed))
        rehashed = _pack(
            xxhash64(_unpack_hash(packed), occurrence), _unpack_position(packed)
        )
        return when(
            _unpack_hash(get(ascending, index - 1)) == _unpack_hash(packed), rehashed
        ).otherwise(packed)

    return transform(ascending, rehash_if_repeated)


def _pack(hashed: Column, position: Column) -> Column:
    return _unpack_hash(hashed).bitwiseOR(position)


def _unpack_hash(packed: Column) -> Column:
    return packed.bitwiseAND(~_POSITION_MASK)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)

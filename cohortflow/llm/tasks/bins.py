"""Harmonic bin packing within a single partition."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

from cohortflow.llm.tasks.batches import Batches, iter_text_bytes
from cohortflow.llm.tasks.tokens import ID_BYTES, Encoder

_TOKENS_PER_BATCH = 1 << 20

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
PIECE_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _INTEGER_COLUMNS], ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at position ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        """Return a slice of ``length`` tokens starting at ``offset`` within this piece."""
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return Piece(self.doc_id, self.start + offset, length, self.doc_tokens, ids)


def split_document(document: Piece, capacity: int, max_waste: float) -> Iterator[Piece]:
    """Split off pieces that fit a size class exactly until the remainder nearly fills its slot."""
    offset = 0
    while offset < document.length:
        length = min(document.length - offset, capacity)
        size_class = capacity // length
        if capacity / size_class - length >= max(1, max_waste * document.length):
            length = capacity // (size_class + 1)
        yield document.part(offset, length)
        offset += length


def pack_bins(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[tuple[int, list[Piece]]]:
    """Pack pieces into bins, yielding ``(size_class, pieces)`` for each bin.

    A bin of class ``j`` holds ``j`` pieces longer than 1/(j+1) and at most 1/j of the capacity.
    Pieces left in open bins at the end are concatenated into bins of class 0.
    """
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield size_class, open_bins.pop(size_class)
    mixed_bin, remaining = [], capacity
    for piece in chain.from_iterable(open_bins.values()):
        if piece.length >= remaining:
            yield 0, [*mixed_bin, piece.part(0, remaining)]
            piece = piece.part(remaining, piece.length - remaining)
            mixed_bin = []
            remaining = capacity
        if piece.length:
            mixed_bin.append(piece)
            remaining -= piece.length
    if mixed_bin:
        yield 0, mixed_bin


def pack_partition(
    batches: Batches, encoder: Encoder, capacity: int, max_waste: float
) -> Batches:
    """Tokenize and pack a partition. Its id (``worker``) is the upper 32 bits of sequence ids."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    documents = _tokenize_documents(chain([first_batch], batches), encoder)
    pieces = (
        piece
        for document in documents
        for piece in split_document(document, capacity, max_waste)
    )
    bins = enumerate(
        pack_bins(pieces, capacity), first_batch["worker"][0].as_py() << 32
    )
    while chunk := list(islice(bins, 1 + _TOKENS_PER_BATCH // capacity)):
        yield pa.record_batch(list(zip(*_rows(chunk))), schema=PIECE_SCHEMA)


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[Piece]:
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), iter_text_bytes(batch["text"])
        ):
            ids = encoder.document(text)
            yield Piece(doc_id, 0, len(ids) // ID_BYTES, len(ids) // ID_BYTES, ids)


def _rows(bins: list[tuple[int, tuple[int, list[Piece]]]]) -> Iterator[tuple]:
    for sequence_id, (size_class, pieces) in bins:
        offset = 0
        for doc_id, start, length, doc_tokens, ids in pieces:
            yield doc_id, start, length, doc_tokens, sequence_id, offset, size_class, ids
            offset += length

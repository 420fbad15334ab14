"""Hashed unigrams and bigrams."""

import numpy as np
import pyarrow as pa

from cohortflow.llm.tasks.batches import Batches, iter_text_bytes
from cohortflow.llm.tasks.hashing import mix64, token_hashes


def ngram_buckets(text: bytes, n_buckets: int) -> np.ndarray:
    """Return the hash bucket of every unigram and bigram in ``text``."""
    tokens = token_hashes(text).astype(np.uint64)
    ngrams = np.concatenate([tokens, tokens[:-1] << np.uint64(32) | tokens[1:]])
    return (mix64(ngrams) % np.uint64(n_buckets)).astype(np.intp)


def count_ngrams(batches: Batches, n_buckets: int) -> Batches:
    """Yield the n-gram ``count`` of each non-empty ``bucket`` for one partition."""
    counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        for text in iter_text_bytes(batch["text"]):
            np.add.at(counts, ngram_buckets(text, n_buckets), 1)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
    )


def log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    """Sum ``log_ratios`` over the n-grams of each text."""
    sums = [
        log_ratios[ngram_buckets(text, len(log_ratios))].sum()
        for text in iter_text_bytes(texts)
    ]
    return pa.array(sums, pa.float64())

import random
from collections import Counter
from struct import pack

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from cohortflow.llm.fingerprints import (
    OrderMinHash,
    fingerprint_documents,
    fingerprint_similarity,
)
from cohortflow.session import create_local_dataframe
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)


def spark_hash(*parts: bytes) -> int:
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state


def reference_fingerprint(text: str | None, scheme: OrderMinHash) -> str:
    """Compute Order MinHash naively, sorting all occurrence-indexed k-mers for each permutation."""
    words = (text or "").encode().split()
    starts = range(max(len(words) - scheme.k + 1, 1))
    kmers = [spark_hash(*words[start : start + scheme.k]) for start in starts]
    occurrences, hash_ring = Counter(), []
    for high_bits in (kmer >> 32 for kmer in kmers):
        occurrence_hash = (
            spark_hash(pack("<Q", high_bits << 32), pack("<i", occurrences[high_bits]))
            >> 32
        )
        hash_ring.append(
            (occurrence_hash if occurrences[high_bits] else high_bits) ^ 2**31
        )
        occurrences[high_bits] += 1
    tuple_hashes = []
    for permutation in range(scheme.n_tuples):
        ring_offset = (permutation << 32) // scheme.n_tuples
        ranked = sorted(
            starts, key=lambda position: (hash_ring[position] - ring_offset) % 2**32
        )
        selected = sorted((ranked * scheme.tuple_length)[: scheme.tuple_length])
        tuple_hashes.append(
            spark_hash(*[pack("<Q", kmers[position]) for position in selected]) >> 32
        )
    return "".join(f"{value:08x}" for value in tuple_hashes)


@pytest.mark.parametrize("scheme", [OrderMinHash(n_tuples=8), OrderMinHash(1, 3, 5)])
def test_fingerprints_match_reference(spark, scheme):
    rows = [
        *[(n, prose(n, n)) for n in (1, 4, 5, 6, 7, 64, 300)],
        (0, "ha " * 999),
        *make_edge_case_rows(),
    ]
    docs_df = make_corpus_df(spark, rows)
    result_df = fingerprint_documents(docs_df, scheme)
    assert result_df.columns == docs_df.columns
    actual = Counter(map(tuple, result_df.select("doc_id", "fingerprint").collect()))
    assert actual == Counter(
        (doc_id, reference_fingerprint(text, scheme)) for doc_id, text in rows
    )


def test_similarity_reflects_edits_order_and_repetition(spark):
    paragraphs = [prose(seed, 200) for seed in range(20)]
    text = " ".join(paragraphs)
    variants = {
        "same": "\n".join(paragraphs),
        "edited": " ".join([*paragraphs[:19], prose(99, 200)]),
        "shuffled": " ".join(random.Random(0).sample(paragraphs, 20)),
        "reversed": " ".join(paragraphs[::-1]),
        "tripled": " ".join([text] * 3),
        "unrelated": prose(100, 4000),
    }
    scheme = OrderMinHash(n_tuples=512)
    similarity = fingerprint_similarity(
        scheme.fingerprint(lit(text)), scheme.fingerprint(col("text"))
    )
    variants_df = create_local_dataframe(
        spark, list(variants.items()), "name string, text string"
    )
    scores = dict(variants_df.select("name", similarity).collect())
    assert (scores["same"], scores["unrelated"]) == (1.0, 0.0)
    assert scores["edited"] == pytest.approx((19 / 21) ** 2, abs=0.06)
    assert 0.3 < scores["shuffled"] < 0.7
    assert scores["reversed"] < 0.1
    assert scores["tripled"] == pytest.approx(1 / 9, abs=0.05)


def test_plan_has_no_python_udf_or_shuffle(spark, typical):
    plan = get_physical_plan(
        fingerprint_documents(spark.read.parquet(f"{typical}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_empty_input(spark):
    assert fingerprint_documents(make_corpus_df(spark, [])).collect() == []

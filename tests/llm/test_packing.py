import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortflow.llm.packing import (
    assemble_sequences,
    pack_documents,
    resolve_tokenizer_path,
)
from cohortflow.llm.queries import packed_pieces
from cohortflow.llm.tasks.tokens import Encoder
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)

ROWS = [*[(k, prose(k, 1 + k * k % 300)) for k in range(400)], *make_edge_case_rows()]
CAPACITY = 512


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def pieces(spark):
    return pack_documents(
        make_corpus_df(spark, ROWS), resolve_tokenizer_path(), CAPACITY
    ).checkpoint()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *"aAeÉΣß.,.,'!1_ \t\n\x1c\x85 ́😀",
        "'s",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), 2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for text in ("".join(rng.choices(fragments, k=30)) for _ in range(2000)):
        assert unpack_token_ids(encoder.document(text.encode())) == encode_with_eos(
            tokenizer, text
        )


def test_every_token_is_packed_exactly_once(pieces):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = Counter()
    actual = Counter()
    for doc_id, text in ROWS:
        token_ids = encode_with_eos(tokenizer, text)
        expected.update(
            (doc_id, len(token_ids), *indexed_token)
            for indexed_token in enumerate(token_ids)
        )
    for row in pieces.collect():
        doc_key, token_ids = (row.doc_id, row.doc_tokens), unpack_token_ids(row.ids)
        assert row.length == len(token_ids) > 0
        actual.update(
            (*doc_key, *indexed_token)
            for indexed_token in enumerate(token_ids, row.start)
        )
    assert actual == expected


def test_bins_match_size_class_and_assemble_without_gaps(pieces):
    bins = defaultdict(list)
    for row in pieces.orderBy("offset").collect():
        bins[row.sequence_id].append(row)
    sequences = assemble_sequences(pieces, CAPACITY, pad_id=7).collect()
    assert len(sequences) == len(bins)
    for sequence in sequences:
        bin_rows = bins[sequence.sequence_id]
        end_offsets = np.cumsum([row.length for row in bin_rows]).tolist()
        assert (
            sequence.offsets == [0, *end_offsets[:-1]]
            and sequence.n_tokens == end_offsets[-1] <= CAPACITY
        )
        token_ids = unpack_token_ids(b"".join(row.ids for row in bin_rows))
        assert unpack_token_ids(sequence.ids) == token_ids + [7] * (
            CAPACITY - end_offsets[-1]
        )
        if bin_rows[0].size_class:
            assert (
                {CAPACITY // row.length for row in bin_rows}
                == {bin_rows[0].size_class}
                == {len(bin_rows)}
            )


def test_query_has_low_padding_and_no_shuffle(spark, typical):
    result_df = packed_pieces(spark, typical)
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert sum(row.length for row in rows) > 0.99 * 4096 * len(
        {row.sequence_id for row in rows}
    )
    document = spark.read.parquet(f"{typical}/documents.parquet").first()
    token_ids = np.array(
        encode_with_eos(Tokenizer.from_file(resolve_tokenizer_path()), document.text),
        "<u4",
    )
    for row in (row for row in rows if row.doc_id == document.doc_id):
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.start : row.start + row.length]
        )


def test_empty_input(spark):
    assert (
        pack_documents(make_corpus_df(spark, []), resolve_tokenizer_path()).collect()
        == []
    )

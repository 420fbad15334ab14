"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(j+1) and at most 1/j of the capacity has size class ``j``, and a full bin of
that class holds exactly ``j`` pieces. A piece's class does not depend on other pieces, so each
partition is packed independently, with one open bin per class and no shuffle.

Packing whole documents would leave about a fifth of each bin empty. A document that wastes too much
space in its class is therefore split so that the first piece fits the next class exactly.
"""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow.llm.corpus import limit_arrow_batch_size
from cohortflow.llm.tasks.bins import PIECE_SCHEMA, pack_partition
from cohortflow.llm.tasks.tokens import ID_BYTES, Encoder
from cohortflow.session import broadcast_with_code

CAPACITY = 4096


def resolve_tokenizer_path(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_id: int = 2,
    max_waste: float = 0.01,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the tokens into training sequences.

    Every token belongs to exactly one piece. A document is split until the wasted space is less
    than ``max_waste`` times its length; with ``max_waste=1`` it is split only where it exceeds
    ``capacity``. ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, the sequence's ``size_class`` (0 for a partition's
    leftover pieces) and the ``ids`` as little-endian unsigned 32-bit integers. Which pieces share a
    sequence depends on how ``docs`` is partitioned, but not on row order within a partition, so
    task retries are deterministic.

    A null or empty text produces only ``eos_id``, and a long text spans several sequences. Null
    document ids are preserved. Duplicate rows are kept, as multi-epoch mixtures require. Other
    columns are ignored. Empty input produces an empty result.
    """
    if capacity < 1 or max_waste < 0:
        raise ValueError("capacity must be positive and max_waste not negative")
    limit_arrow_batch_size(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as tokenizer_file:
        encoder = broadcast_with_code(
            docs.sparkSession, Encoder(tokenizer_file.read(), eos_id)
        )
    df = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("worker")
    )
    return df.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: pack_partition(batches, encoder.value, capacity, max_waste),
        from_arrow_schema(PIECE_SCHEMA),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``n_tokens``, ``offsets`` and padded ``ids``."""
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        rpad(ids, capacity * ID_BYTES, padding).alias("ids"),
    )

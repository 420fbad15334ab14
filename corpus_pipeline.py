"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are checkpointed as Parquet in the
shared directory, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from cohortflow.llm import jaccard, line_dedup, mixing, packing, toxicity
from cohortflow.llm.corpus import WORD_PATTERN, read_table, store, unnest_row, nest_row
from cohortflow.llm.queries import toxicity_model
from cohortflow.sources.scratch import scratch_path, scratch_scope

# Mixing follows deduplication, so it must not repeat documents and can rebalance sources only by
# downsampling. Balanced sources are kept in full, and ``min_fill`` prevents a tiny source from
# shrinking all the others to its own size.
MIXTURE = mixing.MixtureConfig(max_epochs=1.0, min_fill=0.8)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``.

    The remaining documents are unchanged.
    """
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and documents that lose all words.

    ``n_chars`` is recomputed from the new text. Texts that were already null or blank are preserved.
    """
    deduplicated = line_dedup.dedup_lines(nest_row(docs, col("doc_id"), col("text")))
    deduplicated = deduplicated.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return unnest_row(
        deduplicated, text=col("text"), n_chars=length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Texts without words are never treated as duplicates.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to satisfy :data:`MIXTURE`. Null counts as a separate source."""
    fields = [col(name) for name in ("doc_id", "text", "source")]
    return unnest_row(mixing.mix_sources(nest_row(docs, *fields), MIXTURE))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into training sequence segments. Null text yields only EOS."""
    segments = packing.pack_documents(docs, packing.resolve_tokenizer_path())
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table in ``sf_dir`` and return the packed segments.

    Extra columns pass through all stages but the last, and empty input produces empty output. See
    each stage's operator for how nulls, ties and duplicate rows are handled.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark)
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), path)
    return docs

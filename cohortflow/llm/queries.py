"""Queries that run the corpus operators with production settings on a Parquet table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cohortflow.llm import (
    importance,
    jaccard,
    line_dedup,
    mixing,
    neighbours,
    packing,
    secrets,
    toxicity,
)
from cohortflow.llm.corpus import document_key, labelled_sample, read_table

# Maximum number of high-quality documents in the target sample for importance resampling.
TARGET_DOCUMENTS = 20_000


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents, removing lines within edit distance 1 of an earlier line."""
    docs = line_dedup.dedup_lines(read_table(spark, sf_dir, "documents"))
    return docs.withColumn("n_chars", length("text").cast("long"))


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled.

    The target is the documents labelled high quality. The sampling fraction equals their share of
    all labelled documents.
    """
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    is_high_quality = col("quality") == 1
    target = labelled_sample(
        docs, labels.filter(is_high_quality), "quality", TARGET_DOCUMENTS
    )
    fraction = labels.agg(coalesce(avg(is_high_quality.cast("int")), lit(1.0))).first()[
        0
    ]
    log_ratios = importance.fit_log_ratios(docs, target)
    return importance.resample(docs, log_ratios, fraction).drop("text_hash")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a corpus mixture with source proportions flattened by temperature sampling."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = packing.pack_documents(docs, packing.resolve_tokenizer_path())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.similar_documents(read_table(spark, sf_dir, "documents")).drop(
        "text_hash"
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the third of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return toxicity.train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, sf_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_flagged",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, and the spans of all findings."""
    docs = read_table(spark, sf_dir, "documents")
    kinds = [rule.kind for rule in secrets.STRONG_RULES + secrets.WEAK_RULES]
    span = struct(
        "start", array_position(lit(kinds), col("kind")), "kind", "end", "strong"
    )
    findings = secrets.find_secrets(docs).groupBy(
        struct("doc_id", "text_hash").alias("doc")
    )
    findings = findings.agg(sort_array(collect_list(span)).alias("found"))
    spans = coalesce("found", array())

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return (
        docs.select(document_key())
        .join(findings, "doc", "left")
        .select(
            "doc.doc_id",
            *[count_spans(rule.kind) for rule in secrets.STRONG_RULES],
            sha2(format_spans(F.filter(spans, lambda s: s.strong)), 256).alias(
                "base_sha256"
            ),
            format_spans(spans).alias("spans"),
        )
    )

"""Loading, validating and exporting text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode_outer,
    sort_array,
    when,
)

from cohortflow import schemas
from cohortflow.functions.vectors import is_ascending
from cohortflow.operators.features import build_samples
from cohortflow.operators.feedback import label_vectors_from_feedback
from cohortflow.operators.timeline import align_events
from cohortflow.plans import deliveries, features
from cohortflow.sources import catalog, delimited, svmlight
from cohortflow.sources.scratch import materialize, output_path
from cohortflow.sources.store import TableStore
from cohortflow.sources.text import read_numbered_lines, write_lines
from cohortflow.sources.warehouse import Warehouse


def load_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered event lines into typed columns, with nulls for unparseable fields."""
    parsed = delimited.parse_lines(Warehouse(spark, folder).event_lines, schemas.EVENTS)
    return parsed.select("line_id", *schemas.EVENTS.names)


def load_mortality_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered death notices into typed columns, with nulls for unparseable fields."""
    parsed = delimited.parse_lines(
        Warehouse(spark, folder).outcome_lines, schemas.OUTCOMES
    )
    return parsed.select("line_id", *schemas.OUTCOMES.names)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read events from the delivered event files."""
    return delimited.read_events(spark, Warehouse(spark, folder).event_files())


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read mortality outcomes from the delivered death notices."""
    return delimited.read_outcomes(spark, Warehouse(spark, folder).outcome_files())


def register_external_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register event files as an external table and query line count and last date per patient."""
    files = Warehouse(spark, folder).event_files()
    catalog.register_external_table(spark, "delivered_events", files, schemas.EVENTS)
    return spark.sql("""
        SELECT patient_id, count(*) AS lines, max(event_date) AS last_date
        FROM delivered_events
        GROUP BY patient_id
        """)


def conform_events(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the death register to ``DEATH`` events so that event operators can process it."""
    column_mapping = {
        "event_id": lit("DEATH"),
        "event_date": "outcome_date",
        "value": "label",
    }
    return delimited.conform_to_event_schema(
        Warehouse(spark, folder).outcomes, column_mapping
    )


def ingest_validated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest event files with strict validation and return each line's ``status`` and fields."""
    store = TableStore(spark, output_path(spark, "ingested_events"))
    deliveries.ingest_events(store, Warehouse(spark, folder).event_lines)
    accepted = store.read(deliveries.EVENTS).select(
        "line_id", lit("ok").alias("status"), *schemas.EVENTS.names
    )
    rejected = store.read(deliveries.QUARANTINE).select(
        "line_id", col("reason").alias("status")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def load_svmlight_files(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Explode well-formed sample lines into one row per index-value pair.

    A label-only line produces a single row with ``pair_no`` 0.
    """
    lines = Warehouse(spark, folder).sample_lines()
    validated = materialize(svmlight.check_samples(lines, n_features=None))
    svmlight.report_rejected(validated, output or output_path(spark, "unparsed_lines"))
    samples = svmlight.filter_accepted_samples(validated)
    pairs = samples.select("*", posexplode_outer("features").alias("place", "pair"))
    pair_no = coalesce(col("place") + 1, lit(0)).alias("pair_no")
    return pairs.select("line_id", pair_no, "dataset", "label", "pair.*")


def read_svmlight(spark: SparkSession, folder: str) -> DataFrame:
    """Read labelled sparse vectors from the SVMLight sample files."""
    return svmlight.read_svmlight(spark, Warehouse(spark, folder).sample_files())


def validate_svmlight_files(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Return each sample line's validation status and quarantine invalid lines."""
    validated = materialize(
        svmlight.check_samples(Warehouse(spark, folder).sample_lines())
    )
    svmlight.report_rejected(
        validated, output or output_path(spark, "rejected_samples")
    )
    features = when(col("status") == "ok", col("features"))
    return validated.select(
        "line_id",
        "status",
        array_size(features).alias("n_pairs"),
        is_ascending(features).alias("ascending"),
    )


def write_svmlight(spark: SparkSession, folder: str) -> DataFrame:
    """Write historical samples as SVMLight text, sorted by patient, and return the lines."""
    path = output_path(spark, "samples")
    svmlight.write_svmlight(
        build_samples(*Warehouse(spark, folder).history), path, ["patient_id"]
    )
    return read_numbered_lines(spark, path).select("line_id", "line")


def write_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Write aligned events as sorted delimited text and read them back."""
    path = output_path(spark, "aligned_events")
    aligned = align_events(*Warehouse(spark, folder).history)
    delimited.write_stage(aligned, path, order_by=["patient_id", "event_id"])
    return delimited.read_stage(spark, path, aligned.schema)


def export_feedback_samples(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Export vectors labelled with their latest feedback as SVMLight lines for retraining."""
    tables = Warehouse(spark, folder)
    labelled = label_vectors_from_feedback(tables.vectors, tables.feedback)
    samples = labelled.withColumn("features", sort_array("features"))
    lines = materialize(
        svmlight.with_svmlight_line(samples).select("vector_id", "line")
    )
    write_lines(lines, output or output_path(spark, "feedback_samples"))
    return lines


def export_indexed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Export counts per patient and feature as globally sorted text and return the lines."""
    path = output_path(spark, "indexed_counts")
    return features.export_indexed_counts(*Warehouse(spark, folder).history, path)

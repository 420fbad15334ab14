"""Register tables and views for querying the data with Spark SQL."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortflow.operators import statistics
from cohortflow.operators.cohorts import ALIVE, DEAD, filter_identified
from cohortflow.sources.delimited import parse_lines
from cohortflow.sources.filesystem import Location


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> DataFrame:
    """Register a folder of delimited files as ``name``, replacing any existing definition.

    The external table ``<name>_text`` exposes the raw lines, and the view ``name`` exposes the
    typed columns. Dropping either does not delete the files.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain table name")
    source = Location(spark, path)
    table = f"{name}_text"
    if not source.exists():
        raise FileNotFoundError(f"{path} does not exist")
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} is not an external table; dropping it would lose its data"
        )
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    lines = spark.catalog.createTable(
        table, source.uri(), "text", StructType.fromDDL("line string")
    )
    parse_lines(lines, schema).select(schema.names).createOrReplaceTempView(name)
    return spark.table(name)


def register_views(events: DataFrame, outcomes: DataFrame) -> None:
    """Register four temporary views per cohort. No data is read until a view is queried.

    The views are ``alive_events``, ``alive_event_counts``, ``alive_encounter_counts`` and
    ``alive_record_lengths``, plus their ``dead`` equivalents. They have no join hints because the
    outcomes table may grow after registration; Spark measures it and handles skew on each query.
    """
    views = {
        "events": filter_identified(events),
        "event_counts": statistics.count_patient_events(events),
        "encounter_counts": statistics.count_patient_encounters(events),
        "record_lengths": statistics.compute_record_lengths(events),
    }
    for name, df in views.items():
        for cohort, join_type in ((ALIVE, "anti"), (DEAD, "semi")):
            cohort_df = df.join(outcomes.select("patient_id"), "patient_id", join_type)
            cohort_df.createOrReplaceTempView(f"{cohort}_{name}")


def register_reports(report: DataFrame) -> None:
    """Register the ``event_report`` and ``encounter_report`` chart views over a cohort report."""
    for metric in ("event", "encounter"):
        title = metric.capitalize()
        report.filter(col("metric") == metric).select(
            col("average").alias(f"Average_{title}"),
            col("maximum").alias(f"Max_{title}"),
            col("minimum").alias(f"Min_{title}"),
            col("cohort").alias("Mortality"),
        ).createOrReplaceTempView(f"{metric}_report")

"""Incremental merges of delivered files into tables initialized from historical data.

``state`` is the table's directory. Reuse it to merge only files delivered since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans import deliveries
from cohortflow.plans.feature_table import FeatureTable
from cohortflow.sources.scratch import output_path
from cohortflow.sources.store import TableStore
from cohortflow.sources.warehouse import Warehouse


def merge_event_deliveries(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Merge delivered event files into the per-patient code summary and return it."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    deliveries.initialize_code_summary(store, tables.events)
    deliveries.merge_event_deliveries(store, tables.event_lines)
    return store.read(deliveries.CODE_SUMMARY)


def merge_death_notices(spark: SparkSession, folder: str, state: str = "") -> DataFrame:
    """Upsert delivered notices into the death register and return it, one row per patient."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    deliveries.initialize_death_register(store, tables.outcomes)
    deliveries.merge_death_notices(store, tables.outcome_lines)
    return store.read(deliveries.DEATH_REGISTER)


def refresh_count_features(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Refresh count features with delivered events and deaths and return the changed counts."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    feature_table = FeatureTable(store, *tables.history)
    feature_table.build()
    return feature_table.refresh(tables.event_lines, tables.outcome_lines)


def _open_warehouse_and_store(
    spark: SparkSession, folder: str, state: str
) -> tuple[Warehouse, TableStore]:
    return Warehouse(spark, folder), TableStore(
        spark, state or output_path(spark, "merged")
    )

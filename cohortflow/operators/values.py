"""Missing value handling for events: drop, fill with a constant, or impute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from cohortflow.functions.parsing import is_finite
from cohortflow.operators.codes import filter_coded_events
from cohortflow.operators.cohorts import filter_identified
from cohortflow.operators.joins import lookup_join
from cohortflow.sources.scratch import materialize


def drop_missing_values(events: DataFrame) -> DataFrame:
    """Drop events with a null value. Zero is not treated as missing."""
    return events.filter(col("value").isNotNull())


def fill_missing_values(events: DataFrame, fill_value: float = 0.0) -> DataFrame:
    """Replace null values with ``fill_value`` and flag those events with ``was_missing``."""
    return events.withColumns(
        {
            "value": coalesce("value", lit(fill_value)),
            "was_missing": col("value").isNull(),
        }
    )


def impute_mean_values(events: DataFrame, patient_threshold: int = 10) -> DataFrame:
    """Replace null values with the code's mean and flag those events as ``imputed``.

    The mean is taken over per-patient means, so a patient with many events cannot dominate it.
    Values stay null unless the code has finite values from more than ``patient_threshold`` patients.
    """
    finite_events = filter_coded_events(filter_identified(events)).filter(
        is_finite(col("value"))
    )
    code_means = materialize(
        finite_events.groupBy("event_id", "patient_id")
        .agg(avg("value").alias("value"))
        .groupBy("event_id")
        .agg(when(count("*") > patient_threshold, avg("value")).alias("_mean"))
        .dropna()
    )
    value, mean = col("value"), col("_mean")
    return (
        lookup_join(events, code_means, "event_id", "left")
        .withColumn("imputed", value.isNull() & mean.isNotNull())
        .withColumn("value", coalesce(value, mean))
        .select(*events.columns, "imputed")
    )

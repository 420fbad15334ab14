"""Event code operators. Codes match exactly, with no case, whitespace or Unicode normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when


def filter_coded_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null code."""
    return events.filter(col("event_id").isNotNull())


def filter_codes(events: DataFrame, pattern: str) -> DataFrame:
    """Return the events whose code contains a match for the regex ``pattern``."""
    return events.filter(col("event_id").rlike(pattern))


def build_code_dictionary(events: DataFrame) -> DataFrame:
    """Return each code's most frequent ``description``, with ``variants`` and ``occurrences`` counts.

    Ties are broken by taking the first description in byte order.
    """
    description_counts = (
        filter_coded_events(events).groupBy("event_id", "event_description").count()
    )
    sort_key = when(
        col("event_description").isNotNull(),
        struct((-col("count")).alias("rarity"), "event_description"),
    )
    return description_counts.groupBy("event_id").agg(
        F.min(sort_key).event_description.alias("description"),
        count("event_description").alias("variants"),
        F.sum("count").alias("occurrences"),
    )

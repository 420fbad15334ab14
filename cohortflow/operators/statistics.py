"""Descriptive statistics comparing deceased and living patients.

An *event* is a row with a code, an *encounter* is a distinct date in a patient's rows, and the
*record length* is the number of days between a patient's first and last dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    initcap,
    lit,
    median,
    row_number,
    sort_array,
    struct,
    when,
)

from cohortflow.defaults import CODE_CATEGORIES, TOP_CODES
from cohortflow.operators.codes import filter_coded_events
from cohortflow.operators.cohorts import cohort_name, death_dates, filter_identified
from cohortflow.operators.joins import can_broadcast


def count_patient_events(events: DataFrame) -> DataFrame:
    """Return each patient's ``event_count``."""
    return (
        filter_identified(events)
        .groupBy("patient_id")
        .agg(count("event_id").alias("event_count"))
    )


def count_patient_encounters(events: DataFrame) -> DataFrame:
    """Return each patient's ``encounter_count``."""
    encounter_count = count_distinct("event_date").alias("encounter_count")
    return filter_identified(events).groupBy("patient_id").agg(encounter_count)


def compute_record_lengths(events: DataFrame) -> DataFrame:
    """Return each patient's ``record_length``, which is null if they have no event dates."""
    return filter_identified(events).groupBy("patient_id").agg(record_length_expr())


def record_length_expr() -> Column:
    """Return the aggregate expression for ``record_length``."""
    return datediff(F.max("event_date"), F.min("event_date")).alias("record_length")


def compute_record_metrics(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute all per-patient metrics in a single scan and add the cohort.

    Events are pre-aggregated by patient and date before the shuffle, then by patient before the
    join to the death register. ``row_count`` includes rows without a code.
    """
    daily_counts = (
        filter_identified(events)
        .groupBy("patient_id", "event_date")
        .agg(count("*").alias("row_count"), count("event_id").alias("event_count"))
    )
    patients = daily_counts.groupBy("patient_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("event_count").alias("event_count"),
        count("event_date").alias("encounter_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        record_length_expr(),
    )
    return _add_cohort_column(patients, outcomes)


def summarize_event_counts(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum events per patient in each cohort."""
    patients = _add_cohort_column(count_patient_events(events), outcomes)
    return patients.groupBy("cohort").agg(*_summary_aggregates("event_count", "events"))


def summarize_encounter_counts(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum encounters per patient in each cohort."""
    patients = _add_cohort_column(count_patient_encounters(events), outcomes)
    return patients.groupBy("cohort").agg(
        *_summary_aggregates("encounter_count", "encounters")
    )


def summarize_record_lengths(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the mean, exact median, minimum and maximum record length in each cohort."""
    return (
        _add_cohort_column(compute_record_lengths(events), outcomes)
        .groupBy("cohort")
        .agg(*_record_length_aggregates())
    )


def compute_cohort_statistics(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the ``patients`` count and all ten summary statistics for each non-empty cohort."""
    return (
        compute_record_metrics(events, outcomes)
        .groupBy("cohort")
        .agg(
            count("*").alias("patients"),
            *_summary_aggregates("event_count", "events"),
            *_summary_aggregates("encounter_count", "encounters"),
            *_record_length_aggregates(),
        )
    )


def build_cohort_report(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the average, maximum and minimum per ``metric`` and cohort, for charting.

    In this report, the ``event`` metric counts all of a patient's rows, including uncoded ones.
    """
    metrics = compute_record_metrics(events, outcomes).select(
        initcap("cohort").alias("cohort"),
        col("row_count").cast("double").alias("event"),
        col("encounter_count").cast("double").alias("encounter"),
    )
    return (
        metrics.unpivot("cohort", ["event", "encounter"], "metric", "amount")
        .groupBy("metric", "cohort")
        .agg(
            avg("amount").alias("average"),
            F.max("amount").alias("maximum"),
            F.min("amount").alias("minimum"),
        )
    )


def compute_code_frequencies(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the ``occurrences`` of each code per cohort, counting events rather than patients.

    If the death register is too large to broadcast, events are pre-aggregated by patient and code
    before the join. This limits each patient to one row per code, which avoids join skew.
    """
    patient_codes = filter_coded_events(filter_identified(events)).select(
        "patient_id", "event_id"
    )
    deaths = death_dates(outcomes).select("patient_id", "dead")
    if can_broadcast(deaths):
        patient_codes = patient_codes.withColumn("count", lit(1))
        deaths = broadcast(deaths)
    else:
        patient_codes = patient_codes.groupBy("patient_id", "event_id").count()
    return (
        patient_codes.join(deaths, "patient_id", "left")
        .groupBy(cohort_name(col("dead")), "event_id")
        .agg(F.sum("count").alias("occurrences"))
    )


def get_top_codes(
    events: DataFrame,
    outcomes: DataFrame,
    k: int = TOP_CODES,
    patterns: Sequence[str] = CODE_CATEGORIES,
) -> DataFrame:
    """Return the ``k`` most frequent codes per cohort and ``category``, with rank ``place``.

    A code belongs to every category whose pattern matches any part of it. Ties are broken by
    ``event_id`` in descending order.
    """
    categories = array(
        *(when(col("event_id").rlike(pattern), pattern) for pattern in patterns)
    )
    rank_window = Window.partitionBy("cohort", "category").orderBy(
        desc("occurrences"), desc("event_id")
    )
    return (
        compute_code_frequencies(events, outcomes)
        .withColumn("category", explode(array_compact(categories)))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select("cohort", "category", "place", "event_id", "occurrences")
    )


def build_descriptive_table(
    events: DataFrame, outcomes: DataFrame, k: int = TOP_CODES
) -> DataFrame:
    """Return each cohort's ten summary statistics and its top codes as comma-separated lists."""

    def concat_codes(category: str) -> Column:
        ranked_code = when(col("category") == category, struct("place", "event_id"))
        return array_join(sort_array(collect_list(ranked_code)).event_id, ",")

    code_lists = {
        f"top_{category.lower()}": concat_codes(category)
        for category in CODE_CATEGORIES
    }
    top_codes = (
        get_top_codes(events, outcomes, k)
        .groupBy("cohort")
        .agg(*(codes.alias(name) for name, codes in code_lists.items()))
    )
    cohort_stats = compute_cohort_statistics(events, outcomes).drop("patients")
    return cohort_stats.join(top_codes, "cohort", "left").fillna(
        "", subset=list(code_lists)
    )


def _add_cohort_column(patients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``cohort`` to per-patient rows. Join keys are unique on both sides, so there is no skew."""
    joined = patients.join(death_dates(outcomes), "patient_id", "left")
    return joined.select("patient_id", cohort_name(col("dead")), *patients.columns[1:])


def _summary_aggregates(column: str, suffix: str) -> list[Column]:
    return [
        avg(column).alias(f"avg_{suffix}"),
        F.min(column).alias(f"min_{suffix}"),
        F.max(column).alias(f"max_{suffix}"),
    ]


def _record_length_aggregates() -> list[Column]:
    # The exact median keeps one counter per distinct length, so the date range bounds its state.
    avg_length, min_length, max_length = _summary_aggregates("record_length", "length")
    return [
        avg_length,
        median("record_length").alias("median_length"),
        min_length,
        max_length,
    ]

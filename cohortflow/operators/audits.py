"""Data quality audits to review before relying on statistics or features."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from cohortflow import schemas
from cohortflow.defaults import CODE_CATEGORIES
from cohortflow.functions.parsing import matches
from cohortflow.operators.codes import filter_coded_events
from cohortflow.operators.cohorts import death_dates, filter_identified
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.timeline import (
    DEFAULT_WINDOW,
    StudyWindow,
    align_events,
    filter_observation_window,
)
from cohortflow.operators.values import drop_missing_values
from cohortflow.sources.scratch import materialize


def event_quality(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count the ``events`` and ``patients`` affected by each data quality ``finding``."""
    row_counts = events.groupBy(*schemas.EVENTS.names).agg(F.count("*").alias("copies"))
    code, value = col("event_id"), col("value")
    checks = {
        "null_patient": col("patient_id").isNull(),
        "null_code": code.isNull(),
        "null_date": col("event_date").isNull(),
        "null_value": value.isNull(),
        "malformed_code": ~matches(code, rf"(?:{'|'.join(CODE_CATEGORIES)})\d+"),
        "value_not_one": (code.startswith("DIAG") | code.startswith("DRUG"))
        & (value != 1),
    }
    metrics = {
        name: when(condition, col("copies")) for name, condition in checks.items()
    }
    metrics["repeated_row"] = col("copies") - 1
    violations = row_counts.groupBy("patient_id").agg(*_named_sums(metrics))

    event_dates = filter_identified(events).select("patient_id", "event_date")
    after_death = (
        lookup_join(event_dates, death_dates(outcomes), "patient_id")
        .filter(col("event_date") > col("outcome_date"))
        .groupBy("patient_id")
        .agg(F.count("*").alias("after_death"))
    )
    findings = [
        struct(
            lit(name).alias("finding"),
            _sum_or_zero(col(name)).alias("events"),
            _count_patients_with(col(name)).alias("patients"),
        )
        for name in [*metrics, "after_death"]
    ]
    return _aggregate_to_rows(
        violations.unionByName(after_death, allowMissingColumns=True), findings
    )


def cohort_definitions(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compare cohort sizes under three rules that agree only when ``outcomes`` is clean.

    ``membership`` is this library's rule. ``not_in`` follows SQL ``NOT IN`` semantics, where one
    null id empties the alive cohort. ``label_join`` counts an event once per matching outcome row,
    as dead if that row has a label.
    """
    outcome_counts = outcomes.groupBy("patient_id").agg(
        F.count("*").alias("notices"), F.count("label").alias("labelled")
    )
    n_outcomes, n_null_ids = outcomes.agg(
        F.count("*"), count_if(col("patient_id").isNull())
    ).first()
    patients = (
        events.groupBy("patient_id").count().join(outcome_counts, "patient_id", "left")
    )

    n_events = col("count")
    has_outcome = col("notices").isNotNull()
    passes_not_in = lit(n_outcomes == 0) | (
        lit(n_null_ids == 0) & col("patient_id").isNotNull() & ~has_outcome
    )
    n_unlabelled = coalesce(col("notices") - col("labelled"), lit(1))
    rules = {
        "membership": (when(has_outcome, n_events), when(~has_outcome, n_events)),
        "not_in": (when(has_outcome, n_events), when(passes_not_in, n_events)),
        "label_join": (n_events * col("labelled"), n_events * n_unlabelled),
    }
    sizes = [
        struct(
            lit(rule).alias("cohort_rule"),
            _sum_or_zero(dead).alias("dead_events"),
            _sum_or_zero(alive).alias("alive_events"),
            _count_patients_with(dead).alias("dead_patients"),
            _count_patients_with(alive).alias("alive_patients"),
        )
        for rule, (dead, alive) in rules.items()
    ]
    return _aggregate_to_rows(patients, sizes)


def cohort_attrition(
    events: DataFrame, outcomes: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count events with a patient id by ``label`` and ``fate`` (kept, or the exclusion reason).

    ``patients_lost`` counts the group's ``patients`` who retain no events and so get no sample.
    """
    aligned = align_events(events, outcomes, window.prediction_days, with_dates=True)
    days_to_index = col("time_difference")
    exclusions = {
        "no_index_date": col("index_date").isNull(),
        "no_event_date": col("event_date").isNull(),
        "after_index": (days_to_index < 0) & lit(not window.include_after_index),
        "before_window": days_to_index > window.observation_days,
        "no_value": col("value").isNull(),
        "no_code": col("event_id").isNull(),
    }
    status = coalesce(
        *(when(condition, name) for name, condition in exclusions.items()), lit("kept")
    )
    statuses = [*exclusions, "kept"]
    patients = (
        aligned.withColumn("fate", status)
        .groupBy("patient_id", "label")
        .agg(*(count_if(col("fate") == name).alias(name) for name in statuses))
    )
    return (
        patients.unpivot(
            ["label", (col("kept") == 0).alias("lost")], statuses, "fate", "events"
        )
        .filter(col("events") > 0)
        .groupBy("label", "fate")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("patients"),
            count_if("lost").alias("patients_lost"),
        )
    )


def leakage(
    events: DataFrame, outcomes: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure potential target leakage for each code seen after a deceased patient's index date.

    ``patients_only_after`` counts patients with the code after that date but not in the window.
    """
    deaths = death_dates(outcomes).drop("dead").dropna()
    valid_events = drop_missing_values(filter_coded_events(events)).select(
        "patient_id", "event_id", "event_date"
    )
    days_to_index = datediff("outcome_date", "event_date") - window.prediction_days
    counts = (
        lookup_join(filter_identified(valid_events), deaths, "patient_id")
        .filter(days_to_index <= window.observation_days)
        .groupBy("event_id", "patient_id")
        .agg(
            count_if(days_to_index >= 0).alias("in_window"),
            count_if(days_to_index < 0).alias("after_index"),
            count_if(col("event_date") > col("outcome_date")).alias("after_death"),
        )
    )
    sums = _named_sums(
        {name: col(name) for name in ("in_window", "after_index", "after_death")}
    )
    only_after = count_if(col("in_window") == 0).alias("patients_only_after")
    return (
        counts.groupBy("event_id").agg(*sums, only_after).filter(col("after_index") > 0)
    )


def window_sensitivity(
    events: DataFrame,
    outcomes: DataFrame,
    observation_days: Sequence[int] = (30, 365, 1000, 2000),
    prediction_days: Sequence[int] = (0, 30, 90),
) -> DataFrame:
    """Compute the feature matrix size for every pair of observation and prediction window lengths.

    The events are aligned and shuffled once, with one counter per pair, rather than once per pair.
    """
    windows = list(product(observation_days, prediction_days))
    count_cols = [f"window_{i}" for i in range(len(windows))]
    aligned = drop_missing_values(
        filter_coded_events(align_events(events, outcomes, prediction_days=0))
    )
    candidate_events = filter_observation_window(
        aligned, max(observation_days) + max(prediction_days)
    )

    def is_in_window(observation: int, prediction: int) -> Column:
        return (col("time_difference") - col("label") * prediction).between(
            0, observation
        )

    cell_counts = candidate_events.groupBy("patient_id", "label", "event_id").agg(
        *(
            count_if(is_in_window(*window)).alias(name)
            for window, name in zip(windows, count_cols)
        )
    )
    marginal_totals = cell_counts.groupingSets(
        [["patient_id", "label"], ["event_id"]], "patient_id", "label", "event_id"
    ).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        *(count_if(col(name) > 0).alias(f"{name}_cells") for name in count_cols),
    )
    is_code_total = col("event_id").isNotNull()
    sizes = [
        struct(
            lit(observation).alias("observation_days"),
            lit(prediction).alias("prediction_days"),
            _sum_or_zero(when(is_code_total, col(name))).alias("events"),
            _count_patients_with(col(name)).alias("patients"),
            _count_patients_with(col(name) * col("label")).alias("dead_patients"),
            count_if(is_code_total & (col(name) > 0)).alias("codes"),
            _sum_or_zero(when(is_code_total, col(f"{name}_cells"))).alias("cells"),
        )
        for (observation, prediction), name in zip(windows, count_cols)
    ]
    return _aggregate_to_rows(marginal_totals, sizes)


def outcome_association(counts: DataFrame) -> DataFrame:
    """Compute the 2x2 contingency table and odds ratio against death for each code in ``counts``.

    0.5 is added to every cell (Haldane-Anscombe correction) to keep the ratio finite for rare codes.
    """
    patient_codes = materialize(counts.select("patient_id", "event_id", "label"))
    is_dead = col("label") == 1
    population = patient_codes.select("patient_id", "label").distinct()
    n_dead, n_alive = population.agg(count_if(is_dead), count_if(~is_dead)).first()
    contingency = patient_codes.groupBy("event_id").agg(
        count_if(is_dead).alias("dead_with"),
        count_if(~is_dead).alias("alive_with"),
        (n_dead - count_if(is_dead)).alias("dead_without"),
        (n_alive - count_if(~is_dead)).alias("alive_without"),
    )
    concordant = (col("dead_with") + 0.5) * (col("alive_without") + 0.5)
    discordant = (col("alive_with") + 0.5) * (col("dead_without") + 0.5)
    return contingency.withColumn("odds_ratio", concordant / discordant)


def vocabulary_coverage(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Classify codes as ``used``, ``unknown`` (out of vocabulary) or ``unused`` (not in ``counts``).

    ``patients_over`` counts patients whose count exceeds the stored divisor and so scales above 1.
    """
    histogram = materialize(
        counts.groupBy("event_id", "feature_value").agg(F.count("*").alias("patients"))
    )
    divisors = vocabulary.select("event_id", "divisor")
    count = col("feature_value")
    patients = col("patients")
    metrics = {
        "events": count * patients,
        "patients": patients,
        "patients_over": when(count > col("divisor"), patients),
    }
    usage = lookup_join(histogram, divisors, "event_id", "left").groupBy("event_id")
    status = (
        when(col("idx").isNull(), "unknown")
        .when(patients.isNull(), "unused")
        .otherwise("used")
    )
    return (
        usage.agg(*_named_sums(metrics))
        .join(vocabulary, "event_id", "full")
        .select("event_id", status.alias("status"), "idx", *metrics)
        .fillna(0, subset=list(metrics))
    )


def _sum_or_zero(metric: Column) -> Column:
    return coalesce(F.sum(metric), lit(0))


def _named_sums(metrics: dict[str, Column]) -> list[Column]:
    return [_sum_or_zero(metric).alias(name) for name, metric in metrics.items()]


def _count_patients_with(metric: Column) -> Column:
    """Count non-null patient ids with a positive ``metric``. Assumes one row per patient."""
    return F.count(when(metric > 0, col("patient_id")))


def _aggregate_to_rows(df: DataFrame, summaries: list[Column]) -> DataFrame:
    """Return one row per struct of aggregates, even when ``df`` is empty."""
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))

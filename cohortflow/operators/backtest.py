"""Daily backtesting of a deployed ensemble on historical events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    datediff,
    sort_array,
    struct,
    unix_date,
    when,
)

from cohortflow.functions.vectors import mean_probability
from cohortflow.operators.cohorts import death_dates, filter_identified
from cohortflow.operators.features import apply_vocabulary
from cohortflow.operators.scoring import Scorer
from cohortflow.operators.timeline import DEFAULT_WINDOW, StudyWindow


def daily_risk(
    events: DataFrame,
    outcomes: DataFrame,
    vocabulary: DataFrame,
    scorer: Scorer,
    window: StudyWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute each patient's ``probability`` on every ``index_date`` with an event, up to death.

    Scores use the ``events`` in the observation window ending on that day. ``label`` indicates
    death within the prediction window. Deceased patients without a death date are excluded.

    Margins are linear in the counts, so each day's events are scored once and summed over a rolling
    window, avoiding a range join. Each patient has at most one row per calendar day.
    """
    valid_code = when(col("value").isNotNull(), col("event_id")).alias("event_id")
    counts = (
        filter_identified(events)
        .dropna(subset="event_date")
        .groupBy("patient_id", col("event_date").alias("index_date"), valid_code)
        .agg(count("*").alias("feature_value"))
    )
    in_vocab = col("idx").isNotNull()
    daily_features = (
        apply_vocabulary(counts, vocabulary, keep_unknown=True)
        .groupBy("patient_id", "index_date")
        .agg(
            F.sum(when(in_vocab, col("feature_value")).otherwise(0)).alias("events"),
            sort_array(collect_list(when(in_vocab, struct("idx", "value")))).alias(
                "features"
            ),
        )
    )
    rolling_window = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("index_date"))
        .rangeBetween(-window.observation_days, Window.currentRow)
    )
    margins = [
        F.sum(col("margins")[k]).over(rolling_window)
        for k in range(len(scorer.model_ids))
    ]
    days_to_death = datediff("outcome_date", "index_date")
    return (
        scorer.margins(daily_features)
        .join(death_dates(outcomes), "patient_id", "left")
        .filter(col("dead").isNull() | (days_to_death >= 0))
        .select(
            "patient_id",
            "index_date",
            when(days_to_death <= window.prediction_days, 1)
            .otherwise(0)
            .alias("label"),
            F.sum("events").over(rolling_window).alias("events"),
            array(*margins).alias("margins"),
        )
        .withColumn("probability", mean_probability(col("margins")))
        .drop("margins")
    )

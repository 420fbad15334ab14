"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortflow.session import create_local_dataframe

# The operators' internal and output column names, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row doc digest line number numbers place variant staying n_removed node size first tile "
    "stratum draw tokens weight left blocks epoch profile score label fold kind start end "
    "fingerprint worker rank vector leaf order parsed text_hash odd.name"
).split()


def prose(seed: int, words: int) -> str:
    """Generate random text from a vocabulary of a few thousand words with skewed frequencies."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "ta",
        "ri",
        "vo",
        "be",
        "du",
        "fé",
        "go",
        "hü",
        "pa",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null/duplicate IDs, duplicate rows, and null, empty, blank, Unicode and long texts."""
    texts = [None, "", "", " \t\n", "x", "😀 naïve ǅ\x00 İstanbul 😀", prose(1, 60_000)]
    duplicate_row = (first_id + 20, prose(2, 30))
    return [
        *enumerate(texts, first_id),
        *[duplicate_row] * 3,
        (first_id + 20, prose(3, 30)),
        (None, prose(4, 30)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each set to ``"extra"``, and split into three partitions."""
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    ).repartition(3)


def make_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, and any extra and conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, f"doc_id long, text string{extra_ddl}")
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

"""Parse and format SVMLight lines (``label idx:value idx:value ...``) with zero-based indices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from cohortflow.functions.decimals import format_six_decimals
from cohortflow.functions.parsing import INTEGER, NUMBER, matches, parse_number, strip
from cohortflow.functions.vectors import all_finite, all_within_bounds


def parse_label(line: Column) -> Column:
    """Parse the first token as a number, returning null if it is invalid."""
    return parse_number(regexp_extract(line, r"\S+", 0))


def parse_pairs(line: Column) -> Column:
    """Parse the tokens after the label into a sparse vector, preserving their order.

    Returns null if any token is not an ``idx:value`` pair. An index that overflows 32 bits becomes
    a null ``idx``, and a value that overflows a double becomes infinite.
    """
    pair_pattern = f"{INTEGER}:{NUMBER}"
    # Fast path: nearly all lines are single-spaced, and splitting on one character is much faster.
    tokens = when(matches(line, rf"\S++(?: {pair_pattern})*+"), split(line, " ")).when(
        matches(line, rf"\s*+\S++(?:\s++{pair_pattern})*+\s*+"),
        regexp_extract_all(line, lit(r"\S+"), 0),
    )
    return transform(F.slice(tokens, 2, octet_length(line)), _parse_pair)


def _parse_pair(token: Column) -> Column:
    return struct(
        substring_index(token, ":", 1).try_cast("int").alias("idx"),
        substring_index(token, ":", -1).try_cast("double").alias("value"),
    )


def line_status(
    line: Column, label: Column, pairs: Column, n_features: int | None
) -> Column:
    """Validate a line and return ``ok`` or the first failed check.

    The checks, in order, are ``blank``, ``bad_label``, ``bad_pair`` and ``bad_index``. If
    ``n_features`` is set, the label must be binary and the indices in ``[0, n_features)``.
    Otherwise the line only has to be well formed.
    """
    if n_features is None:
        has_valid_label = label.isNotNull()
        has_valid_indices = all_within_bounds(pairs.idx, -(2**32), 2**32)
    else:
        has_valid_label = label.isNotNull() & ((label == 0) | (label == 1))
        has_valid_indices = all_within_bounds(pairs.idx, -1, n_features)
    return (
        when(label.isNull() & (strip(line) == ""), "blank")
        .when(~has_valid_label, "bad_label")
        .when(~all_finite(pairs.value), "bad_pair")
        .when(~has_valid_indices, "bad_index")
        .otherwise("ok")
    )


def format_line(label: Column, features: Column) -> Column:
    """Format an SVMLight line, preserving feature order. Integer labels have no decimal point."""
    as_long = label.try_cast("long")
    label_text = when(label == as_long, as_long.cast("string")).otherwise(
        label.cast("string")
    )
    pairs = transform(
        features,
        lambda entry: concat(
            entry.idx.cast("string"), lit(":"), format_six_decimals(entry.value)
        ),
    )
    return concat_ws(" ", label_text, pairs)

"""Strict parsing of text fields.

Spark's casts accept padding, ``NaN``, ``1.0d`` and ``2020-1-1``. In clinical files these indicate
a corrupt record, so each field is validated against its exact format before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

# Accepted field formats. Possessive quantifiers keep matching linear on very long lines.
INTEGER = r"[+-]?+\d++"
NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
QUOTABLE_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
WHITE_SPACE = " \t\n\v\f\r"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regex ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is finite, or null if it is null.

    NaN gives false because Spark orders it above infinity.
    """
    return F.abs(number) < float("inf")


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent; null if invalid."""
    number = text.try_cast("double")
    return when(matches(text, NUMBER) & is_finite(number), number)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty or malformed."""
    match data_type:
        case StringType():
            return when(text != "", text)
        case IntegerType() | LongType():
            return when(matches(text, INTEGER), text.try_cast(data_type))
        case DateType():
            return when(matches(text, DATE), text.try_cast(data_type))
        case DoubleType():
            return parse_number(text)
    raise TypeError(f"text fields cannot be read as {data_type.simpleString()}")


def split_quoted(line: Column) -> Column:
    """Split a CSV line into fields, respecting and removing double quotes.

    Returns null if a quoted field is unterminated or has characters after its closing quote.
    """
    has_valid_quotes = matches(
        line, rf"(?:{QUOTABLE_FIELD})(?:,(?:{QUOTABLE_FIELD}))*+"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({QUOTABLE_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quotes, transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def escape_breaks(text: Column) -> Column:
    r"""Escape line breaks and backslashes as ``\n``, ``\r`` and ``\\``."""
    for character, escape in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = replace(text, lit(character), lit(escape))
    return text


def unescape_breaks(text: Column) -> Column:
    """Restore the line breaks and backslashes escaped by :func:`escape_breaks`."""

    def restore_breaks(part: Column) -> Column:
        return replace(replace(part, lit(r"\n"), lit("\n")), lit(r"\r"), lit("\r"))

    restored = array_join(transform(split(text, r"\\\\"), restore_breaks), "\\")
    return when(text.contains("\\"), restored).otherwise(text)


def evaluate_once(expression: Column) -> Column:
    """Wrap a ``select`` expression so that predicate pushdown does not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not do this for generator output.
    """
    return explode(array(expression))

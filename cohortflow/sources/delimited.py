"""Headerless delimited text I/O for events, mortality records and feature pipeline stages."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    size,
    split,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructType

from cohortflow import schemas
from cohortflow.functions.parsing import (
    escape_breaks,
    evaluate_once,
    parse_field,
    split_quoted,
    unescape_breaks,
)
from cohortflow.operators.ordering import sort_rows
from cohortflow.sources.filesystem import publish_output
from cohortflow.sources.text import read_lines, write_lines


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` permissively and add a column for each field in ``schema``.

    Lines are split on every comma, with no quote handling or trimming. An empty, missing or
    malformed field becomes null without affecting the other fields.
    """
    fields = split("line", ",", len(schema) + 1)
    split_df = lines.withColumn("_fields", evaluate_once(fields))
    return split_df.withColumns(_parse_typed_fields(col("_fields"), schema)).drop(
        "_fields"
    )


def parse_events(lines: DataFrame, text_ids: bool = False) -> DataFrame:
    """Parse each ``line`` into an event. Patient IDs are integers, or strings if ``text_ids``."""
    schema = schemas.with_patient_id_type(schemas.EVENTS, text_ids)
    return parse_lines(lines, schema).select(schema.names)


def parse_outcomes(lines: DataFrame, text_ids: bool = False) -> DataFrame:
    """Parse each ``line`` into a mortality record, with IDs typed as in :func:`parse_events`."""
    schema = schemas.with_patient_id_type(schemas.OUTCOMES, text_ids)
    return parse_lines(lines, schema).select(schema.names)


def read_events(spark: SparkSession, path: str, text_ids: bool = False) -> DataFrame:
    """Read events from ``patient_id,event_id,event_description,event_date,value`` files."""
    return parse_events(read_lines(spark, path), text_ids)


def read_outcomes(spark: SparkSession, path: str, text_ids: bool = False) -> DataFrame:
    """Read mortality records from ``patient_id,outcome_date,label`` files."""
    return parse_outcomes(read_lines(spark, path), text_ids)


def validate_event_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` strictly, with support for quoted fields, and add the event columns.

    ``status`` is ``ok`` or the first validation error. On error, all five event columns are null.
    """
    fields, event = col("_fields"), col("_event")
    typed_fields = _parse_typed_fields(fields, schemas.EVENTS)
    status = (
        when(col("line") == "", "blank")
        .when(fields.isNull(), "bad_quoting")
        .when(size(fields) != len(schemas.EVENTS), "bad_field_count")
        .when(event.patient_id.isNull(), "bad_patient_id")
        .when(event.event_id.isNull(), "missing_code")
        .when(event.event_date.isNull(), "bad_date")
        .when(
            event.value.isNull() & (try_element_at(fields, lit(-1)) != ""), "bad_value"
        )
        .otherwise("ok")
    )
    event_struct = struct(*(field.alias(name) for name, field in typed_fields.items()))
    return (
        lines.withColumn("_fields", evaluate_once(split_quoted(col("line"))))
        .withColumn("_event", evaluate_once(event_struct))
        .withColumn("status", status)
        .withColumns(
            {name: when(col("status") == "ok", event[name]) for name in typed_fields}
        )
        .drop("_fields", "_event")
    )


def conform_to_event_schema(
    rows: DataFrame, columns: Mapping[str, str | Column] | None = None
) -> DataFrame:
    """Select, rename and cast columns to match the event schema.

    ``columns`` maps event fields to source columns. Unmapped fields are matched by name, or set to
    null if missing. Strings are parsed with the same rules as file input.
    """
    sources = {
        name: name if name in rows.columns else lit(None)
        for name in schemas.EVENTS.names
    }
    unknown_fields = set(columns or {}) - set(sources)
    if unknown_fields:
        raise ValueError(f"events have no field {sorted(unknown_fields)}")
    selected = rows.select(*(sources | dict(columns or {})).values()).toDF(*sources)

    def cast_column(name: str) -> Column:
        source_type = selected.schema[name].dataType
        target_type = schemas.EVENTS[name].dataType
        if source_type == StringType() and source_type != target_type:
            return parse_field(col(name), target_type)
        return col(name).try_cast(target_type)

    return selected.withColumns({name: cast_column(name) for name in sources})


def write_stage(
    rows: DataFrame, path: str, sep: str = ",", order_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` as delimited text, sorted by ``order_by`` across files in file name order.

    Nulls are written as empty fields. Strings keep their whitespace and are quoted only if needed.
    Line breaks and backslashes are escaped, so each row is one line and the files are splittable.
    """
    writer = _transform_string_columns(
        sort_rows(rows, order_by), escape_breaks
    ).write.options(
        sep=sep,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    publish_output(rows.sparkSession, path, writer.csv)


def read_stage(
    spark: SparkSession, path: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Read the output of :func:`write_stage`. A quoted empty field is read as an empty string."""
    df = spark.read.csv(path, schema, sep=sep, escape='"', nullValue="\0")
    return _transform_string_columns(df, unescape_breaks)


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Write ``idx code`` lines in index order. The escaped code follows the first space."""
    line = concat_ws(" ", "idx", escape_breaks(col("event_id")))
    write_lines(vocabulary.withColumn("line", line), path, order_by=["idx"])


def _transform_string_columns(
    rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns({name: transform(rows[name]) for name in string_columns})


def _parse_typed_fields(fields: Column, schema: StructType) -> dict[str, Column]:
    return {
        field.name: parse_field(get(fields, position), field.dataType)
        for position, field in enumerate(schema)
    }

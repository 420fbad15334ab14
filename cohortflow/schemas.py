"""Explicit schemas for the library's inputs. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

EVENTS = (
    StructType()
    .add("patient_id", LongType())
    .add("event_id", StringType())
    .add("event_description", StringType())
    .add("event_date", DateType())
    .add("value", DoubleType())
)

OUTCOMES = (
    StructType()
    .add("patient_id", LongType())
    .add("outcome_date", DateType())
    .add("label", IntegerType())
)

SPARSE_VECTOR = "array<struct<idx:int,value:double>>"

DELIVERED_LINES = (
    "line_id long, file_name string, received_at timestamp_ntz, line string"
)
SAMPLE_LINES = "line_id long, dataset string, site_id long, line string"
VECTORS = (
    "vector_id long, patient_id long, site_id long, observed_at timestamp_ntz, "
    f"features {SPARSE_VECTOR}"
)
FEEDBACK = "feedback_id long, vector_id long, given_at timestamp_ntz, label int"
MODELS = "model_id long, eta double, mu double, n_seen long, weights array<double>"
VOCABULARY = "event_id string, idx long, divisor long"


def with_patient_id_type(schema: StructType, text_ids: bool) -> StructType:
    """Set ``patient_id`` to string if ``text_ids`` (keeping 017 and 17 distinct), else long."""
    id_field = StructField("patient_id", StringType() if text_ids else LongType())
    return StructType([id_field, *schema.fields[1:]])

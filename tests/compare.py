"""Helpers for comparing Spark results with DuckDB or plain Python results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(conn.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(row) for row in table.to_pylist()]


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point error."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    expected = run_sql(data_dir, sql)
    schema = from_arrow_schema(expected.schema)
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_rows(result_df, collect_rows(expected))


def assert_binomial(count: int, trials: int, probability: float) -> None:
    """Assert that ``count`` is within five standard deviations of the binomial mean."""
    stddev = math.sqrt(trials * probability * (1 - probability))
    assert (
        abs(count - trials * probability) <= 5 * stddev
    ), f"{count} of {trials} at {probability}"


def text_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all part files in a directory, in file name order."""
    parts = sorted(Path(output_dir).glob("part-*"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        floats_last = sorted(value, key=lambda field: isinstance(field, float))
        return 3, [_sort_key(field) for field in floats_last]
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (1, value)
    return 2, str(value)


def _close(mine: object, theirs: object) -> bool:
    if mine == theirs:
        return True
    if isinstance(mine, tuple) and isinstance(theirs, tuple):
        return len(mine) == len(theirs) and all(map(_close, mine, theirs))
    if isinstance(mine, float) and isinstance(theirs, float):
        both_nan = math.isnan(mine) and math.isnan(theirs)
        return both_nan or math.isclose(mine, theirs, rel_tol=1e-10, abs_tol=1e-12)
    return False

"""Helpers for comparing a job's output with the result of its SQL statement in DuckDB."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from refrain.plans.statements import with_shared_relations
from refrain.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared relations and return its sorted rows."""
    return to_sorted_rows(run_sql(data_dir, with_shared_relations(query)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted rows, converting lists to tuples and timestamps to naive UTC."""
    return to_sorted_rows(df.toArrow())


def to_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    return sorted(rows, key=_sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    actual_rows = Counter(to_sorted_rows(actual))
    expected_rows = Counter(to_sorted_rows(expected))
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    rows_match = len(extra) == len(missing) and all(
        all(map(_is_close, *pair)) for pair in zip(extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} extra rows, such as {extra[:2]}; {len(missing)} missing, such as {missing[:2]}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list | tuple | dict):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 3, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (2 if isinstance(value, str) else 1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _normalize_type(kind: pa.DataType):
    if pa.types.is_list(kind):
        return [_normalize_type(kind.value_type)]
    if pa.types.is_struct(kind):
        return {field.name: _normalize_type(field.type) for field in kind}
    return "timestamp" if pa.types.is_timestamp(kind) else str(kind)

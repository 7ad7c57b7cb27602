"""Row-level DataFrame utilities."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from refrain.schemas import Schema, as_struct

_RANGE_BUCKETS = 32


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters reuse the value instead of recomputing it.

    Catalyst inlines a projected expression into each filter that it pushes down, which would parse the
    same JSON several times. A generator blocks that pushdown, so the value is computed exactly once,
    even if nothing uses it.
    """
    return df.withColumn(name, value).withColumn(name, F.explode_outer(F.array(name)))


def assert_rows(df: DataFrame, condition: Column, error_message: Column) -> DataFrame:
    """Fail the job with ``error_message`` at the first row that does not meet ``condition``."""
    return df.filter(F.assert_true(condition, error_message).isNull())


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(as_struct(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def get_column_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the minimum and maximum of a timestamp or bigint column as literals.

    Unlike subqueries, literals are pushed down to a Parquet scan, which then skips data outside the range.
    """
    numeric_value = _as_number(df, column)
    low, high = df.select(F.min(numeric_value), F.max(numeric_value)).first()
    return _typed_literal(df, column, low), _typed_literal(df, column, high)


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate from a few literal ranges that cover every value of a timestamp or bigint column.

    An outlier gets its own range instead of widening the others.
    """
    numeric_value = _as_number(df, column)
    low, high = df.select(F.min(numeric_value), F.max(numeric_value)).first()
    ranges = [(low, high)]
    if low != high:
        bucket = F.floor(
            (numeric_value.cast("double") - low) * (_RANGE_BUCKETS / (high - low))
        ).alias("stretch")
        ranges = (
            df.groupBy(bucket)
            .agg(F.min(numeric_value), F.max(numeric_value))
            .drop("stretch")
            .collect()
        )
    return reduce(
        or_,
        (
            F.col(column).between(
                *(_typed_literal(df, column, bound) for bound in bounds)
            )
            for bounds in ranges
        ),
    )


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampType)


def _as_number(df: DataFrame, column: str) -> Column:
    return F.unix_micros(column) if _is_timestamp(df, column) else F.col(column)


def _typed_literal(df: DataFrame, column: str, value: int | None) -> Column:
    literal = f"bigint({'NULL' if value is None else value})"
    return F.expr(
        f"timestamp_micros({literal})" if _is_timestamp(df, column) else literal
    )

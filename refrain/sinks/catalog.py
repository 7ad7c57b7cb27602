"""Register sink tables in the session catalog."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from refrain.schemas import Schema, as_struct
from refrain.storage import Folder

# Scalar types supported by sink tables. They may be nested to any depth in structs, maps and arrays.
SUPPORTED_SCALARS = (
    StringType,
    BooleanType,
    ByteType,
    ShortType,
    IntegerType,
    LongType,
    FloatType,
    DoubleType,
    DecimalType,
    CharType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def validate_sink_schema(schema: StructType) -> StructType:
    """Return the schema, or raise ``TypeError`` naming the first column with an unsupported type."""
    for field in schema:
        _check_type(field.dataType, field.name)
    return schema


def _check_type(kind: DataType, column_path: str) -> None:
    if isinstance(kind, StructType):
        for field in kind:
            _check_type(field.dataType, f"{column_path}.{field.name}")
    elif isinstance(kind, ArrayType):
        _check_type(kind.elementType, f"{column_path}.element")
    elif isinstance(kind, MapType):
        _check_type(kind.keyType, f"{column_path}.key")
        _check_type(kind.valueType, f"{column_path}.value")
    elif not isinstance(kind, SUPPORTED_SCALARS):
        raise TypeError(
            f"column {column_path} has the unsupported type {kind.simpleString()}"
        )


def declare_external_table(
    name: str, schema: Schema, folder: Folder, recreate: bool = False
) -> None:
    """Create an external Parquet table over ``folder`` unless ``name`` already exists.

    With ``recreate``, an existing table is dropped first. Its data is preserved because the table is external.
    """
    spark = folder.spark
    schema = validate_sink_schema(as_struct(schema))
    if spark.catalog.tableExists(name):
        if not recreate:
            return
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so dropping it could lose data"
            )
        spark.sql(f"DROP TABLE {quote_identifier(*name.split('.'))}")
    spark.catalog.createTable(name, folder.create().uri, "parquet", schema)


def declare_view(name: str, query: str, folder: Folder, recreate: bool = False) -> None:
    """Create a view over the files in ``folder``, replacing an existing one only if ``recreate`` is set.

    A view over a scratch folder is temporary and lasts only for the session.
    """
    quoted_name = quote_identifier(*name.split("."))
    if recreate or not folder.spark.catalog.tableExists(quoted_name):
        folder.spark.sql(
            f"CREATE OR REPLACE {'TEMPORARY' if folder.made_by_this_run else ''} VIEW {quoted_name} AS {query}"
        )


def table_name_for(folder: Folder, stem: str) -> str:
    """Return a deterministic, folder-specific table name from ``stem`` and a hash of the folder URI."""
    return f"{stem}_{hashlib.blake2s(folder.uri.encode(), digest_size=6).hexdigest()}"


@contextmanager
def job_table_name(folder: Folder, stem: str, kind: str = "TABLE") -> Iterator[str]:
    """Yield the name for a job's table or ``VIEW``. For a scratch folder, drop it from the catalog on exit."""
    name = table_name_for(folder, stem)
    try:
        yield name
    finally:
        if folder.made_by_this_run:
            folder.spark.sql(f"DROP {kind} IF EXISTS {quote_identifier(name)}")


def quote_identifier(*parts: str) -> str:
    """Quote each part with backticks and join them into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)

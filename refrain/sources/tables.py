"""Readers for the tables in a data directory, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from refrain.endpoint import Endpoint
from refrain.schemas import TABLE_SCHEMAS

# Cap the micro-batch size when streaming a backlog to limit the work lost on failure.
BACKLOG_BATCH_BYTES = 256 * 2**30


def table_source(data_dir: str, name: str) -> Endpoint:
    """Return the table's endpoint. The braces make the path a glob, so streaming also works on a single file."""
    return Endpoint(
        "parquet",
        f"{data_dir}/{{{name}}}.parquet",
        {"maxBytesPerTrigger": BACKLOG_BATCH_BYTES},
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table's files in place, with no ordering guarantee."""
    return table_source(data_dir, name).stream(spark, TABLE_SCHEMAS[name])

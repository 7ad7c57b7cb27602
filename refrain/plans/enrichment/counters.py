"""Jobs that extract counters from statistics records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.counters import extract_counter_variants, is_valid_counter
from refrain.operators.documents import to_documents
from refrain.operators.enrich import (
    validate_overviews,
    extract_first_records,
    with_counters,
)
from refrain.schemas import COUNTER_COLUMNS, COUNTERS
from refrain.sources.tables import read_table


def snapshot_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested overview records, including per-area records, with their counters."""
    return with_counters(read_table(spark, data_dir, "stat_snapshots")).drop("stats")


def snapshot_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested version of each overview's first record, which covers all areas."""
    return extract_first_records(read_table(spark, data_dir, "stat_snapshots")).select(
        "snapshot_ts", "entry_id", "stats"
    )


def snapshot_counters(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each overview's eight counters and a validity flag. With ``strict``, fail on an invalid overview."""
    return validate_overviews(read_table(spark, data_dir, "stat_snapshots"), strict)


def flatten_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the eight counters of each valid window result into columns, using the service's field names."""
    valid_results = with_counters(
        read_table(spark, data_dir, "enriched_windows")
    ).filter("ok")
    counter_columns = [
        F.col(column).alias(key) for key, column in COUNTER_COLUMNS.items()
    ]
    return valid_results.select(
        "write_id", "tweet_hash", "tweets", "event_time", *counter_columns
    )


def cast_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and cast each counter individually, to show why a window result is rejected."""
    results = read_table(spark, data_dir, "enriched_windows")
    raw_counters = results.select(
        "write_id",
        F.posexplode(extract_counter_variants("stats")).alias("place", "sent"),
    )
    return raw_counters.select(
        "write_id",
        F.get(F.lit(list(COUNTERS)), "place").alias("counter"),
        is_valid_counter(F.col("sent")).alias("ok"),
        F.when(F.col("ok"), F.col("sent").try_cast("bigint")).alias("value"),
    )


def conform_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each enriched window result to the document schema."""
    return to_documents(
        with_counters(read_table(spark, data_dir, "enriched_windows")), "write_id", "ok"
    )

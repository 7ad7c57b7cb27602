"""Explicit schemas for every record that the jobs read or write. Schemas are never inferred."""

from pyspark.sql.types import StructType

Schema = str | StructType

# The eight counters: key in a statistics record -> column in a stored document.
COUNTER_COLUMNS = {
    "TotalCases": "total_cases_count",
    "TotalDeaths": "total_deaths_count",
    "TotalRecovered": "total_recovered_count",
    "NewCases": "new_cases_count",
    "NewDeaths": "new_deaths_count",
    "NewRecovered": "new_recovered_count",
    "ActiveCases": "active_cases_count",
    "Serious,Critical": "critical_cases_count",
}
COUNTERS = tuple(COUNTER_COLUMNS.values())
_COUNTER_FIELDS_DDL = ", ".join(f"{name} bigint" for name in COUNTERS)

EVENT = "tweet_hash string, tweet string, event_time string"
EVENT_FIELDS = ("tweet_hash", "tweet", "event_time")
DOCUMENT_SCHEMA = (
    f"hash string, content array<string>, timestamp string, {_COUNTER_FIELDS_DDL}"
)
DOCUMENT_FIELDS = ("hash", "content", "timestamp", *COUNTERS)
SNAPSHOT_SCHEMA = f"snapshot_ts timestamp, {_COUNTER_FIELDS_DDL}"

# A shuffle does not preserve arrival order, so these columns record it.
EVENT_ORDER = ("arrived_at", "event_id")
RECORD_ORDER = ("appended_at", "record_id")

TABLE_SCHEMAS = {
    # Raw lines ingested from the connections. Rows with the same line_id are duplicates.
    "raw_lines": "line_id bigint, feed_id bigint, received_at timestamp, value string",
    # The topic's JSON values. Producer retries share a source_id.
    "topic_records": (
        "record_id bigint, topic_partition bigint, topic_offset bigint, appended_at timestamp, "
        "source_id bigint, value string"
    ),
    # Topic offsets committed by consumer groups.
    "offset_commits": (
        "commit_id bigint, group_name string, topic_partition bigint, next_offset bigint, "
        "committed_at timestamp"
    ),
    # An archive of decoded events with their producer-assigned hashes.
    "message_events": f"event_id bigint, arrived_at timestamp, {EVENT}",
    # Partial window aggregates, saved before merging. Rows with the same partial_id are duplicates.
    "window_partials": (
        "partial_id bigint, window_start timestamp, tweet_hash string, tweets array<string>, "
        "event_time string"
    ),
    # Window results with their statistics record, as written. Rows with the same write_id are duplicates.
    "enriched_windows": (
        "write_id bigint, window_end timestamp, tweet_hash string, tweets array<string>, "
        "event_time string, stats string"
    ),
    # Store contents from previous runs, one document per hash.
    "stored_documents": DOCUMENT_SCHEMA,
    # Statistics snapshots, one JSON record per row. row_pos 0 covers all areas.
    "stat_snapshots": "entry_id bigint, snapshot_ts timestamp, row_pos int, stats string",
    # Records with every type that a sink table supports, keyed by s and on_day.
    "typed_records": (
        "typed_id bigint, s string, i8 tinyint, b boolean, i16 smallint, i32 int, i64 bigint, f float, "
        "d double, ch string, big decimal(38,0), amount decimal(38,18), instant timestamp, on_day date, "
        "time_us bigint, local_ts timestamp_ntz, r struct<a:int,b:string>, "
        "m array<struct<k:string,v:bigint>>, xs array<string>"
    ),
}


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema

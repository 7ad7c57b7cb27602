"""Input helpers shared across plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refrain.operators.enrich import Snapshots
from refrain.operators.events import filter_usable_events
from refrain.schemas import DOCUMENT_SCHEMA
from refrain.sinks.keyed import KeyedTable
from refrain.sources.replay import Replay
from refrain.sources.tables import read_table, stream_table
from refrain.storage import Folder

# The column that defines arrival order for each table.
_ARRIVAL_COLUMNS = {
    "raw_lines": "received_at",
    "topic_records": "appended_at",
    "message_events": "arrived_at",
    "stat_snapshots": "snapshot_ts",
    "enriched_windows": "write_id",
    "typed_records": "typed_id",
}


def read_archived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived events that are valid for windowing as a batch DataFrame."""
    return filter_usable_events(read_table(spark, data_dir, "message_events"))


def stream_archived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived events that are valid for windowing, with no ordering guarantee."""
    return filter_usable_events(stream_table(spark, data_dir, "message_events"))


def create_daily_replay(
    data_dir: str, table: str, folder: Folder, without: Sequence[str] = ()
) -> Replay:
    """Create a replay of a recorded table, batched by arrival day, dropping the unneeded columns in ``without``."""
    return Replay.by_day(
        read_table(folder.spark, data_dir, table).drop(*without),
        _ARRIVAL_COLUMNS[table],
        folder / table,
    )


def create_ordered_replay(
    data_dir: str, table: str, folder: Folder, without: Sequence[str] = ()
) -> Replay:
    """Like ``create_daily_replay``, but batched by volume, for jobs that need arrival order but no fixed boundaries."""
    return Replay.in_order(
        read_table(folder.spark, data_dir, table).drop(*without),
        _ARRIVAL_COLUMNS[table],
        folder / table,
    )


def load_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    """Load the valid snapshots from all recorded overviews."""
    return Snapshots(read_table(spark, data_dir, "stat_snapshots"))


def open_seeded_store(data_dir: str, folder: Folder) -> KeyedTable:
    """Open the job's store, seeding it with the recorded documents only if it is new, so reruns do not reset it."""
    store = KeyedTable(folder / "store", DOCUMENT_SCHEMA, ["hash"])
    if store.is_new():
        store.upsert(read_table(folder.spark, data_dir, "stored_documents"))
    return store

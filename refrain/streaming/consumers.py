"""Topic consumers for archiving records and resuming from a consumer group's offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.times import utc_day, utc_hour
from refrain.operators.events import decode_records
from refrain.operators.groups import broadcast_if_small, last_per_key
from refrain.schemas import EVENT_FIELDS
from refrain.sinks.keyed import KeyedTable
from refrain.storage import Folder, materialize, release_materialized
from refrain.streaming.runner import FileTable, StreamRunner

STARTING_POINTS = ("committed", "earliest")
_OFFSETS_SCHEMA = "group_name string, topic_partition bigint, next_offset bigint"

# Maximum number of partition offsets inlined as literals so predicate pushdown can skip consumed records.
_MAX_PUSHDOWN_OFFSETS = 128


def start_archive(
    records: DataFrame, archive: Folder, runner: StreamRunner
) -> FileTable:
    """Archive valid records under ``status=ok``, partitioned by event day and hour.

    Invalid records are quarantined with their raw value in their own status partitions, so the topic is decoded
    only once. Rebalancing avoids small files for late events and splits oversized hourly partitions.
    """
    partition_cols = {
        "status": F.col("status"),
        "event_day": utc_day("event_ts"),
        "event_hour": utc_hour("event_ts"),
    }
    rebalanced = (
        decode_records(records)
        .withColumns(partition_cols)
        .hint("rebalance", *partition_cols)
    )
    return runner.to_files(
        "archive", rebalanced, archive, partition_by=list(partition_cols)
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per group and partition, even if an earlier commit was higher."""
    latest_commits = last_per_key(
        commits, ["group_name", "topic_partition"], ["committed_at", "commit_id"]
    )
    return latest_commits.select("group_name", "topic_partition", "next_offset")


def filter_from_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep records at or after the ``position`` of their ``topic_partition``. Partitions without one are kept in full."""
    highest_offsets = offsets.orderBy(F.desc("position")).take(_MAX_PUSHDOWN_OFFSETS)
    predicates = [
        f"(topic_partition != {row.topic_partition} OR topic_offset >= {row.position})"
        for row in highest_offsets
    ]
    records = records.filter(" AND ".join(predicates) or "true")
    if len(highest_offsets) < _MAX_PUSHDOWN_OFFSETS:
        return records
    joined = records.join(
        broadcast_if_small(offsets, offsets.count()), "topic_partition", "left"
    )
    return joined.filter("position IS NULL OR topic_offset >= position").drop(
        "position"
    )


def resume_consumer_group(
    records: DataFrame,
    commits: DataFrame,
    group: str,
    folder: Folder,
    start: str = "committed",
) -> FileTable:
    """Decode a record stream into a table, resuming from the offsets of consumer ``group``, and save the end offsets.

    If ``start`` is ``earliest``, the group's commits are ignored. Offsets saved by a previous run always
    apply, so records are not reprocessed even if the topic is copied to new files.
    """
    if start not in STARTING_POINTS:
        raise ValueError(
            f"unknown starting point {start!r}; choose from {', '.join(STARTING_POINTS)}"
        )
    offsets_table = KeyedTable(
        folder / "positions", _OFFSETS_SCHEMA, ["group_name", "topic_partition"]
    )
    known_offsets = (
        offsets_table.read().unionByName(get_committed_offsets(commits))
        if start == "committed"
        else offsets_table.read()
    )
    start_offsets = materialize(
        known_offsets.filter(F.col("group_name") == group)
        .groupBy("topic_partition")
        .agg(F.max("next_offset").alias("position"))
    )
    with StreamRunner(folder / "progress") as runner:
        decoded = decode_records(filter_from_offsets(records, start_offsets))
        columns = ["topic_partition", "topic_offset", "status", *EVENT_FIELDS]
        table = runner.to_files("consume", decoded.select(*columns), folder / "records")
    new_records = filter_from_offsets(table.read(), start_offsets)
    end_offsets = new_records.groupBy("topic_partition").agg(
        (F.max("topic_offset") + 1).alias("next_offset")
    )
    offsets_table.upsert(end_offsets.withColumn("group_name", F.lit(group)))
    release_materialized(start_offsets)
    return table

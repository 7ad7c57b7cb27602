"""Test streaming queries by adding input step by step and checking the output after each step."""

import json

import pytest

from refrain import plans
from refrain.endpoint import Endpoint
from refrain.operators.events import get_valid_events, decode_records
from refrain.operators.windows import TWENTY_SECONDS, TumblingWindows
from refrain.schemas import COUNTER_COLUMNS, RECORD_ORDER, TABLE_SCHEMAS
from refrain.sources.snapshots import open_snapshots
from refrain.streaming.aggregate import start_window_history
from refrain.streaming.consumers import resume_consumer_group
from refrain.streaming.gate import WindowBuffer
from refrain.streaming.runner import StreamRunner
from refrain.streaming.sessions import start_sessions
from refrain.streaming.tallies import start_burst_alerts
from refrain.streaming.trends import start_term_watch
from tests.comparing import collect_sorted_rows
from tests.helpers import (
    FileStreamSource,
    timestamp_at,
    collected_timestamp_at,
    time_text,
)

EVENT_SCHEMA = "tweet_hash string, event_id bigint, tweet string, event_time string, event_ts timestamp"

# One entry per run: input events (hash, id, second) and expected closed windows (hash, start, texts, first second).
BATCHES_WITH_EXPECTED_OUTPUT = [
    ([("a", 1, 5), ("a", 2, 1), ("b", 3, 19.999999)], []),
    ([("a", 4, 3), ("a", 5, 20)], [("a", 0, "124", 5), ("b", 0, "3", 19.999999)]),
    ([("a", 6, 10), ("a", 7, 11), ("a", 8, 25)], []),
    ([("z", 9, 60)], [("a", 20, "58", 20)]),
]


def event(key, event_id, second):
    return key, event_id, str(event_id), time_text(second), timestamp_at(second)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", EVENT_SCHEMA)


@pytest.mark.parametrize("gated", [False, True])
def test_windows_close_once_across_restarts(inbox, folder, gated):
    closed_windows, late_events = [], []

    def aggregate_texts(events_df):
        return TWENTY_SECONDS.list_texts(events_df, ["event_id"]).drop("window_end")

    for events, expected_windows in BATCHES_WITH_EXPECTED_OUTPUT:
        closed_windows.clear()
        inbox.add(*[event(*fields) for fields in events])
        with StreamRunner(folder / "progress") as runner:
            if gated:
                WindowBuffer().start(
                    inbox.stream,
                    lambda emitted_df, _: closed_windows.extend(
                        collect_sorted_rows(aggregate_texts(emitted_df))
                    ),
                    runner,
                    on_late=lambda late_df, _: late_events.extend(
                        collect_sorted_rows(late_df.select("event_id", "watermark_ts"))
                    ),
                )
            else:
                runner.each_batch(
                    "windows",
                    aggregate_texts(inbox.stream),
                    lambda batch_df, _: closed_windows.extend(
                        collect_sorted_rows(batch_df)
                    ),
                )
        assert closed_windows == [
            (key, collected_timestamp_at(start), tuple(texts), time_text(first_time))
            for key, start, texts, first_time in expected_windows
        ]
    assert late_events == (
        [(6, collected_timestamp_at(20)), (7, collected_timestamp_at(20))]
        if gated
        else []
    )


def test_lagging_partition_holds_back_watermark_until_idle(spark, folder, tmp_path):
    source = FileStreamSource(
        spark,
        tmp_path / "inbox",
        "topic_partition bigint, appended_at timestamp, event_ts timestamp",
    )
    emitted_counts = []
    with StreamRunner(folder / "progress") as runner:
        WindowBuffer(idle_seconds=5).start(
            source.stream,
            lambda events_df, _: emitted_counts.append(events_df.count()),
            runner,
        )
        for records in (
            [(0, 100, 90), (1, 100, 1)],
            [(1, 101, 2), (0, 106, 91)],
            [(0, 106.000001, 92)],
            [(1, 107, 3)],
        ):
            source.add(
                *[
                    (partition, timestamp_at(appended_at), timestamp_at(second))
                    for partition, appended_at, second in records
                ]
            )
            runner.drain()
    assert emitted_counts == [0, 0, 2, 0]


def test_window_duration_and_watermark_delay_are_configurable(inbox, folder):
    with StreamRunner(folder / "progress") as runner:
        closed_windows = runner.to_files(
            "windows",
            TumblingWindows(seconds=7, delay_seconds=30).count(inbox.stream),
            folder / "out",
        )
        # Windows are aligned to the epoch, so the first one spans seconds [-3, 4).
        for second, expected in ((0, []), (33, []), (1, []), (34, [(2,)])):
            inbox.add(event("a", second, second))
            runner.drain()
            assert (
                collect_sorted_rows(closed_windows.read().select("copies")) == expected
            )
    with pytest.raises(ValueError, match="positive length"):
        TumblingWindows(seconds=0)


def test_late_event_merges_two_sessions(inbox, folder):
    with StreamRunner(folder / "progress") as runner:
        sessions = start_sessions(
            inbox.stream, ["event_id"], folder / "sessions", runner
        )
        inbox.add(event("a", 1, 120), event("a", 2, 0), event("a", 3, 180.000001))
        runner.drain()
        assert sessions.read().count() == 3
        inbox.add(event("a", 4, 60))
    assert collect_sorted_rows(sessions.read()) == [
        ("a", collected_timestamp_at(0), collected_timestamp_at(120), 3, (1,)),
        (
            "a",
            collected_timestamp_at(180.000001),
            collected_timestamp_at(180.000001),
            1,
            (3,),
        ),
    ]


def test_late_events_retract_and_trigger_alerts(inbox, folder):
    with StreamRunner(folder / "progress") as runner:
        alerts = start_burst_alerts(inbox.stream, folder / "alerts", runner)
        for seconds, expected in (([21] * 5, [(5, 0)]), ([1, 2], []), ([22], [(6, 2)])):
            inbox.add(*[event("a", 0, second) for second in seconds])
            runner.drain()
            assert (
                collect_sorted_rows(alerts.read().select("copies", "previous_copies"))
                == expected
            )


def test_saved_offsets_prevent_reprocessing(spark, folder, tmp_path):
    def make_record(partition, offset):
        return (
            offset,
            partition,
            offset,
            timestamp_at(0),
            None,
            json.dumps({"tweet_hash": "h"}),
        )

    def collect_offsets(table):
        return collect_sorted_rows(
            table.read().select("topic_partition", "topic_offset")
        )

    topic = FileStreamSource(spark, tmp_path / "topic", TABLE_SCHEMAS["topic_records"])
    commits_df = spark.createDataFrame(
        [(1, "g", 0, 9, timestamp_at(0)), (2, "g", 0, 2, timestamp_at(1))],
        TABLE_SCHEMAS["offset_commits"],
    )
    topic.add(make_record(0, 1), make_record(0, 2), make_record(1, 7))
    assert collect_offsets(
        resume_consumer_group(topic.stream, commits_df, "g", folder / "all", "earliest")
    ) == [(0, 1), (0, 2), (1, 7)]
    assert collect_offsets(
        resume_consumer_group(topic.stream, commits_df, "g", folder / "g")
    ) == [(0, 2), (1, 7)]
    topic.add(make_record(0, 2), make_record(1, 7), make_record(1, 8))
    assert collect_offsets(
        resume_consumer_group(topic.stream, commits_df, "g", folder / "g")
    ) == [(0, 2), (1, 7), (1, 8)]
    with pytest.raises(ValueError, match="unknown starting point"):
        resume_consumer_group(topic.stream, commits_df, "g", folder / "g", "latest")


def test_watched_terms_are_configurable(spark, awkward_data):
    counts_df = plans.watch_term_counts(
        spark, awkward_data, terms=["up", "up", "nothing"]
    )
    assert collect_sorted_rows(counts_df.select("term").distinct()) == [("up",)]


def test_snapshot_arriving_after_last_event_updates_output(spark, folder, tmp_path):
    topic = FileStreamSource(spark, tmp_path / "topic", TABLE_SCHEMAS["topic_records"])
    snapshot_source = FileStreamSource(
        spark, tmp_path / "overviews", TABLE_SCHEMAS["stat_snapshots"]
    )
    snapshots = open_snapshots(spark, Endpoint("parquet", str(snapshot_source.folder)))
    topic.add(
        (
            1,
            0,
            1,
            timestamp_at(1),
            None,
            json.dumps(
                {"tweet_hash": "h", "tweet": "mask", "event_time": time_text(1)}
            ),
        )
    )
    with StreamRunner(folder / "progress") as runner:
        term_counts = start_term_watch(
            get_valid_events(decode_records(topic.stream)),
            snapshots,
            folder / "terms",
            runner,
        )
        history = start_window_history(
            topic.stream,
            RECORD_ORDER,
            snapshots,
            folder / "all",
            folder / "bad",
            runner,
        )
        for case_count in (1, 2):
            snapshot_source.add(
                (
                    case_count,
                    timestamp_at(10 * case_count),
                    0,
                    json.dumps(dict.fromkeys(COUNTER_COLUMNS, case_count)),
                )
            )
            runner.drain()
            assert [
                table.read().first().new_cases_count for table in (term_counts, history)
            ] == [case_count, case_count]

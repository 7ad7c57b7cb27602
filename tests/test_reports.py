"""Test reports on small boundary-case inputs against hand-computed results."""

import hashlib
import json

import pytest

from refrain import plans
from refrain.schemas import COUNTER_COLUMNS
from tests.awkward_tables import write_tables
from tests.comparing import collect_sorted_rows
from tests.helpers import timestamp_at, collected_timestamp_at, time_text

MICROS_PER_SECOND = 10**6
VALID_EVENT_JSON = json.dumps({"tweet_hash": "h", "event_time": time_text(0)})


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path, **tables))
    )


def make_archived_events(*events):
    """Build archived event rows from (hash, text, event time in seconds) tuples given in arrival order."""
    return [
        (event_id, timestamp_at(event_id), key, text, time_text(second))
        for event_id, (key, text, second) in enumerate(events)
    ]


def stats(value):
    return json.dumps(dict.fromkeys(COUNTER_COLUMNS, value))


def snapshots(*readings):
    return [
        (snapshot_id, timestamp_at(second), 0, stats(value))
        for snapshot_id, (second, value) in enumerate(readings)
    ]


def test_consumer_lag(report):
    records = [
        (1, 0, 5, timestamp_at(10), None, "{bad"),
        (2, 0, 9, timestamp_at(20), None, VALID_EVENT_JSON),
        (3, 0, 7, timestamp_at(25), None, VALID_EVENT_JSON),
    ]
    commits = [
        (1, "g", 0, 4, timestamp_at(9)),
        (2, "g", 0, 4, timestamp_at(10)),
        (3, "g", 0, 50, timestamp_at(30)),
        (4, "g", 0, 3, timestamp_at(30)),
    ]
    commits += [(5, "G", 0, 1, timestamp_at(31)), (6, "g", 1, 0, timestamp_at(31))]
    assert [
        row[4:]
        for row in report(
            plans.consumer_lag, topic_records=records, offset_commits=commits
        )
    ] == [
        (None, None, False),
        (6, 2, False),
        (10, 0, False),
        (10, 7, True),
        (10, 9, False),
        (None, None, False),
    ]


def test_partition_health(report):
    log_entries = [
        (100, 3_590, VALID_EVENT_JSON),
        (101, 3_595, None),
        (104, 3_600.000_001, VALID_EVENT_JSON),
        (106, 3_599, VALID_EVENT_JSON),
    ]
    records = [
        (offset, 0, offset, timestamp_at(second), None, value)
        for offset, second, value in log_entries
    ]
    assert report(plans.partition_health, topic_records=records) == [
        (0, collected_timestamp_at(0), 3, 1, 1, 0, 5 * MICROS_PER_SECOND),
        (0, collected_timestamp_at(3_600), 1, 0, 2, 1, 5 * MICROS_PER_SECOND + 1),
    ]


def test_feed_outages(report):
    arrivals = [(1, 0), (1, 300), (1, 300), (1, 601), (2, 700), (3, 1_000)]
    lines = [
        (line_id, feed, timestamp_at(second), None)
        for line_id, (feed, second) in enumerate(arrivals)
    ]
    assert report(plans.feed_outages, raw_lines=lines) == [
        (
            1,
            collected_timestamp_at(300),
            collected_timestamp_at(601),
            301 * MICROS_PER_SECOND,
            False,
        ),
        (
            1,
            collected_timestamp_at(601),
            collected_timestamp_at(1_000),
            399 * MICROS_PER_SECOND,
            True,
        ),
    ]


def test_watermark_delay_sweep(report):
    events = make_archived_events(
        ("a", "", 1), ("b", "", 25), ("a", "", 19), ("c", "", 0), ("b", "", 20)
    )
    losses_by_delay = {
        0: (2, 2, 1),
        1: (2, 2, 1),
        5: (2, 2, 1),
        **dict.fromkeys([20, 60, 600, 3_600, 86_400], (0, 0, 0)),
    }
    expected = [(delay, 5, *losses) for delay, losses in losses_by_delay.items()]
    assert report(plans.watermark_delay_sweep, message_events=events) == expected


def test_document_versions(report):
    versions = [
        (1, 40, None, 7),
        (2, 60, [], "N/A"),
        *[(3, 40, ["a", None], 8)] * 2,
        (5, 20, [], None),
    ]
    writes = [
        (write_id, timestamp_at(window_end), "h", texts, None, stats(value))
        for write_id, window_end, texts, value in versions
    ]
    assert report(plans.document_versions, enriched_windows=writes) == [
        (1, "h", 1, 3, collected_timestamp_at(40), False, 0, 7),
        (3, "h", 2, 5, collected_timestamp_at(40), False, 2, 8),
        (5, "h", 3, None, collected_timestamp_at(20), True, 0, None),
    ]


def test_raw_variants(report):
    variants = [
        (1, 1, "hi"),
        (1, 1, "hi"),
        (2, 1, "#hi"),
        (3, 2, "hi "),
        (4, 1, "Hi"),
        (5, 1, "Hi"),
        (6, 1, None),
    ]
    lines = [
        (line_id, feed, timestamp_at(0), value) for line_id, feed, value in variants
    ]
    assert report(plans.raw_variants, raw_lines=lines) == [
        (hashlib.sha256(b"hi").hexdigest(), "hi", 3, 3, 2, "#hi", 1)
    ]


def test_hash_consistency(report):
    pairs = [
        ("1", ""),
        ("2", ""),
        ("2", ""),
        ("2", " "),
        ("3", "a"),
        ("3", None),
        (None, "a"),
        ("4", "A"),
    ]
    events = [
        (event_id, timestamp_at(0), key, text, "unreadable")
        for event_id, (key, text) in enumerate(pairs)
    ]
    expected = [("1", "", 1, 2, 1), ("2", "", 2, 2, 2), ("2", " ", 1, 1, 2)]
    assert report(plans.hash_consistency, message_events=events) == expected


def test_volume_rollup(report):
    events = make_archived_events(
        ("a", None, 19.999_999),
        ("a", "", 20),
        ("a", " ", 60),
        ("b", "x", 60),
        (None, "x", 60),
    )
    assert report(plans.volume_rollup, message_events=events) == [
        ("day", collected_timestamp_at(0), 4, 2, 2, 0.5),
        ("hour", collected_timestamp_at(0), 4, 2, 2, 0.5),
        ("minute", collected_timestamp_at(0), 2, 1, 2, 0.5),
        ("minute", collected_timestamp_at(60), 2, 2, 0, 0),
        ("window", collected_timestamp_at(0), 1, 1, 1, 0),
        ("window", collected_timestamp_at(20), 1, 1, 1, 0),
        ("window", collected_timestamp_at(60), 2, 2, 0, 0),
    ]


def test_volume_with_counters(report):
    events = make_archived_events(
        ("a", "", 0), ("a", "", 3_599), ("a", "", 3_600), ("a", "", 7_200)
    )
    snapshot_rows = snapshots((3_600, 10), (7_000, 8), (7_200, "N/A"), (7_201, None))
    assert report(
        plans.volume_with_counters, message_events=events, stat_snapshots=snapshot_rows
    ) == [
        (collected_timestamp_at(0), 2, 1, 10, 10, None, None),
        (collected_timestamp_at(3_600), 1, 1, 8, 8, -2, -2),
        (collected_timestamp_at(7_200), 1, 1, None, None, None, None),
    ]


def test_volume_case_correlation(report):
    # Hourly event counts are 1, 1, 3, 2 and case increments are 10, 30, 20, 20, so volume lags cases by one hour.
    events = make_archived_events(
        *(("a", "", 3_600 * hour) for hour in (0, 1, 2, 2, 2, 3, 3))
    )
    snapshot_rows = snapshots(
        *((3_600 * hour, total) for hour, total in enumerate([0, 10, 40, 60, 80]))
    )
    rows = report(
        plans.volume_case_correlation,
        message_events=events,
        stat_snapshots=snapshot_rows,
    )
    metrics_by_lag = {lag: metrics for lag, *metrics in rows}
    assert list(metrics_by_lag) == list(range(-6, 7))
    assert [metrics_by_lag[lag] for lag in (1, 2)] == [
        [3, pytest.approx(1)],
        [2, pytest.approx(-1)],
    ]
    assert [metrics_by_lag[lag] for lag in (-2, 3, 4)] == [
        [2, None],
        [1, None],
        [0, None],
    ]


def test_salvage_records(report):
    payloads = [
        {"tweet_hash": "h", "event_time": "2024-01-01T02:00:01+02:00"},
        {"tweet": "hi", "event_time": "1704067200500"},
        {"event_time": time_text(0)},
        {"tweet_hash": "h", "event_time": "2024-02-30T00:00:00Z"},
    ]
    raw_values = [*map(json.dumps, payloads), VALID_EVENT_JSON, "{"]
    records = [
        (offset, 0, offset, timestamp_at(0), None, value)
        for offset, value in enumerate(raw_values)
    ]
    assert report(plans.salvage_records, topic_records=records) == [
        (0, "bad_time", "h", None, time_text(1)),
        (1, "no_hash", hashlib.sha256(b"hi").hexdigest(), "hi", time_text(0.5)),
    ]


def test_retry_limit_sweep(report):
    attempts = [
        (1, 0),
        (1, 10),
        (1, 70.000_001),
        (2, 5),
        (2, 5),
        (None, 0),
        (None, 1),
        (3, 0),
        (3, 90_000),
    ]
    records = [
        (offset, 0, offset, timestamp_at(second), source_id, VALID_EVENT_JSON)
        for offset, (source_id, second) in enumerate(attempts)
    ]
    expected = [
        (1, 1, 3),
        (10, 2, 2),
        (60, 2, 2),
        (600, 3, 1),
        (3_600, 3, 1),
        (86_400, 3, 1),
    ]
    assert report(plans.retry_limit_sweep, topic_records=records) == expected


def test_counter_staleness(report):
    events = make_archived_events(
        ("a", "", 19), ("a", "", 20), ("a", "", 1_839), ("a", "", 1_840)
    )
    actual = report(
        plans.counter_staleness,
        message_events=events,
        stat_snapshots=snapshots((40, 1)),
    )
    assert actual == [(collected_timestamp_at(0), 4, 1, 1, 1_820 * MICROS_PER_SECOND)]


def test_trace_records_reports_each_outcome(report):
    day_seconds = 86_400
    events = [
        (2, "a", 1),
        (1, "a", 19),
        (3, "b", 5),
        (4, "b", 20),
        (day_seconds, "a", 2),
        (day_seconds, "b", 40),
        (day_seconds, "a", None),
    ]
    payloads = [
        json.dumps({"tweet_hash": key, "event_time": second and time_text(second)})
        for _, key, second in events
    ]
    records = [
        (n, 0, n, timestamp_at(appended_at), None, payloads[n])
        for n, (appended_at, _, _) in enumerate(events)
    ]
    first_day = timestamp_at(0).date()
    second_day = timestamp_at(day_seconds).date()
    assert report(plans.trace_records, topic_records=records) == [
        (0, "a", collected_timestamp_at(20), first_day, "stored", 2),
        (1, "a", collected_timestamp_at(20), first_day, "stored", 1),
        (2, "b", collected_timestamp_at(20), first_day, "overwritten", None),
        (3, "b", collected_timestamp_at(40), second_day, "stored", 1),
        (4, "a", collected_timestamp_at(20), first_day, "late", None),
        (5, "b", collected_timestamp_at(60), None, "open", None),
        (6, "a", None, None, "quarantined", None),
    ]


def test_schema_drift_uses_last_duplicate_key_and_distinguishes_numeric_strings(report):
    drifted_json = r'{"tweet": 1, "tw\u0065et": "1", "Tweet": 1e400, "": {"a": 1, "a": 2}, "q\"": ["}"], "n": null, "b": false}'
    log_entries = [
        (86_400, drifted_json),
        (1, VALID_EVENT_JSON),
        (0, VALID_EVENT_JSON),
        (0, "[]"),
    ]
    records = [
        (n, 0, n, timestamp_at(appended_at), None, value)
        for n, (appended_at, value) in enumerate(log_entries)
    ]
    first_day = timestamp_at(0).date()
    second_day = timestamp_at(86_400).date()
    valid_types = {"event_time": "string", "tweet": "absent", "tweet_hash": "string"}
    drifted_types = {
        "": "object",
        "Tweet": "number",
        "b": "boolean",
        "event_time": "absent",
        "n": "null",
        'q"': "array",
    }
    drifted_types |= {"tweet": "string", "tweet_hash": "absent"}
    assert report(plans.topic_schema_drift, topic_records=records) == [
        *(
            (first_day, field, json_type, True, 2, 0, 2, first_day)
            for field, json_type in valid_types.items()
        ),
        *(
            (second_day, field, json_type, field in valid_types, 1, 1, 0, second_day)
            for field, json_type in drifted_types.items()
        ),
    ]


def test_change_feed_detects_changes_by_exact_comparison(report):
    versions = [
        ("old", ["a", None], "t", 1),
        ("old", [None, "a"], "t", 1),
        ("new", None, None, 1),
        ("new", [], None, 1),
    ]
    versions += [
        ("new", [], None, 1),
        ("old", ["lost"], "t", "N/A"),
        ("old", [None, "a"], "u", 1),
    ]
    writes = [
        (n, timestamp_at(20), key, texts, event_time, stats(value))
        for n, (key, texts, event_time, value) in enumerate(versions)
    ]
    documents = [("old", ["a", None], "t", *[1] * 8)]
    changes = report(
        plans.store_change_feed,
        enriched_windows=[*writes, writes[1]],
        stored_documents=documents,
    )
    assert [change[:5] for change in changes] == [
        (1, "update", ("content",), "t", "old"),
        (2, "insert", ("content", "timestamp", *COUNTER_COLUMNS.values()), None, "new"),
        (3, "update", ("content",), None, "new"),
        (6, "update", ("timestamp",), "t", "old"),
    ]

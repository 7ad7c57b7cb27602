"""Tests for parsing timestamps, JSON payloads and counters. The malformed inputs are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from refrain import plans
from refrain.functions.counters import parse_counters
from refrain.functions.times import format_timestamp, parse_timestamp
from refrain.operators.events import decode_records
from refrain.schemas import COUNTER_COLUMNS, EVENT, EVENT_FIELDS
from refrain.sinks.topic import to_json_values
from tests.awkward_tables import BAD_TIMES
from tests.comparing import collect_sorted_rows, sql_rows
from tests.helpers import assert_column_results


def test_parses_timestamps_to_millisecond_precision(spark):
    cases = {
        "2024-01-01 00:00:19.999999": 1704067219999,
        "2024-01-01 00:00:20.5": 1704067220500,
        "2024-01-01 00:00:20": 1704067220000,
        **dict.fromkeys(BAD_TIMES),
    }
    assert_column_results(
        spark, lambda value: F.unix_millis(parse_timestamp(value)), cases
    )


def test_timestamps_round_trip_for_dst_transitions_and_historical_dates(spark):
    timestamps = [
        "2024-03-10 02:30:00.000000",
        "2024-11-03 04:00:00.000001",
        "1969-12-31 23:59:59.999999",
        "1582-10-10 00:00:00.100000",
    ]
    assert_column_results(
        spark,
        lambda value: format_timestamp(parse_timestamp(value)),
        dict(zip(timestamps, timestamps)),
    )


def test_lines_without_timestamp_use_ingestion_time(spark, awkward_data):
    start_time = datetime.now(UTC)
    result_rows = collect_sorted_rows(plans.ingest_time(spark, awkward_data))
    assert [row[:2] for row in result_rows] == sql_rows(
        awkward_data, "SELECT line_id, value FROM raw_lines"
    )
    assert all(
        start_time <= datetime.fromisoformat(f"{row[2]}Z") <= datetime.now(UTC)
        for row in result_rows
    )


def test_decode_records_assigns_status(spark):
    valid_fields = '"tweet_hash":"h","event_time":"2024-01-01 00:00:05"'
    cases = {
        f"{{{valid_fields}}}": ("ok", "h", None),
        f' {{"x":{{"tweet":"inner"}},"tweet":"a","tweet":" \\u00e9",{valid_fields}}}\n': (
            "ok",
            "h",
            " é",
        ),
        f'{{{valid_fields},"tweet_hash":-12,"tweet":[1, {{"a": null}}]}}': (
            "ok",
            "-12",
            '[1,{"a":null}]',
        ),
        f'{{{valid_fields},"_":"x"}}': ("ok", "h", None),
        f'{{{valid_fields},"_":[1]}}': ("ok", "h", None),
        f'{{{valid_fields},"tweet_hash":1e400,"tweet":"\\":1.5, [2.50]"}}': (
            "ok",
            "1e400",
            '":1.5, [2.50]',
        ),
        f'{{{valid_fields},"tweet_hash" : 12345678901234567890.5 }}': (
            "ok",
            "12345678901234567890.5",
            None,
        ),
        f'{{{valid_fields},"tweet_hash":12345678901234567891.5}}': (
            "ok",
            "12345678901234567891.5",
            None,
        ),
        f'{{{valid_fields},"tweet":[-0.10, 7, "1.5", {{"a": 2E-3}}]}}': (
            "ok",
            "h",
            '[-0.10,7,"1.5",{"a":2E-3}]',
        ),
        **dict.fromkeys(
            [
                f'{{{valid_fields},"a":01.5}}',
                f'{{{valid_fields},"a":1.}}',
                f"{{{valid_fields},1.5:2}}",
            ],
            ("bad_json", None, None),
        ),
        f'{{{valid_fields}}},{{"_":true}}': ("bad_json", None, None),
        f'{{}}],"_":[{{}},{{{valid_fields}}}': ("bad_json", None, None),
        '{"tweet_hash":"h","event_time":"yesterday"}': ("bad_time", "h", None),
        '{"Tweet_hash":"h","tweet":"t"}': ("no_hash", None, "t"),
        "{}": ("no_hash", None, None),
        **dict.fromkeys(
            [f"{{{valid_fields}", f"{{{valid_fields}}} x", f"{{{valid_fields}}},{{}}"],
            ("bad_json", None, None),
        ),
        **dict.fromkeys(
            [f"[{{{valid_fields}}}]", "null", "", None], ("bad_json", None, None)
        ),
    }
    decoded_df = decode_records(
        spark.createDataFrame(list(zip(cases, cases)), "sent string, value string")
    )
    assert {
        row.sent: (row.status, row.tweet_hash, row.tweet)
        for row in decoded_df.collect()
    } == cases


@settings(max_examples=8, deadline=None, database=None)
@given(
    events=st.lists(
        st.tuples(*[st.none() | st.text(st.characters(codec="utf-8"))] * 3), min_size=20
    )
)
def test_json_round_trip_preserves_all_characters(spark, events):
    json_df = to_json_values(spark.createDataFrame(events, EVENT).coalesce(1))
    assert [
        tuple(row) for row in decode_records(json_df).select(*EVENT_FIELDS).collect()
    ] == events


def test_null_fields_are_serialized(spark):
    payload = (
        to_json_values(spark.createDataFrame([("h", None, None)], EVENT)).first().value
    )
    assert json.loads(payload) == {"tweet_hash": "h", "tweet": None, "event_time": None}


def test_counter_conversion(spark):
    def make_record(last_counter):
        return (
            json.dumps(dict.fromkeys(COUNTER_COLUMNS, 1)).removesuffix("1}")
            + last_counter
            + "}"
        )

    valid_values = {
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        '"+12"': 12,
        '" 7 "': 7,
        "null": None,
        str(2**63 - 1): 2**63 - 1,
    }
    overflow_values = [str(2**63), "9.223372036854775808e18"]
    invalid_values = [
        '"1,234"',
        '"12.9"',
        '""',
        '"NaN"',
        "NaN",
        '"7\\n"',
        "true",
        "[1]",
        "{}",
        *overflow_values,
    ]
    cases = {
        make_record(raw): [1] * 7 + [parsed] for raw, parsed in valid_values.items()
    }
    assert_column_results(
        spark,
        parse_counters,
        cases
        | dict.fromkeys([*map(make_record, invalid_values), '{"TotalCases":1}', None]),
    )


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        (plans.json_decode, "bad topic record"),
        (plans.assign_event_time, "unreadable event time"),
        (plans.snapshot_counters, "malformed statistics record"),
    ],
)
def test_strict_mode_fails_on_bad_input_only(
    spark, awkward_data, empty_data, job, complaint
):
    with pytest.raises(SparkRuntimeException, match=complaint):
        job(spark, awkward_data, strict=True).count()
    assert job(spark, empty_data, strict=True).count() == 0


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (plans.json_decode, "quarantine"),
        (plans.archive_topic, "archive"),
        (plans.window_history_upsert, "quarantine"),
    ],
)
def test_bad_records_are_quarantined_with_value_and_status(
    spark, awkward_data, tmp_path, job, table
):
    job(spark, awkward_data, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / table)).filter(
        "_metadata.file_path NOT LIKE '%/status=ok/%'"
    )
    quarantined_df = written_df.select("record_id", "value", "status")
    bad_records_sql = """SELECT record_id, value, status FROM decoded_records JOIN topic_records USING (record_id)
             WHERE status != 'ok'"""
    assert collect_sorted_rows(quarantined_df) == sql_rows(
        awkward_data, bad_records_sql
    )

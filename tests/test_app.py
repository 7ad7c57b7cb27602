"""End-to-end tests for the collect and aggregate jobs. All messages and statistics are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from refrain import cli
from refrain.app import open_document_store, run_streaming_jobs
from refrain.endpoint import Endpoint
from refrain.operators.user_code import TypedMapping
from refrain.schemas import COUNTER_COLUMNS, EVENT, TABLE_SCHEMAS
from refrain.settings import build_folder_settings, load_settings
from refrain.sources.topic import arrival_order, from_kafka_rows, read_published
from tests.comparing import collect_sorted_rows
from tests.helpers import (
    FileStreamSource,
    timestamp_at,
    collected_timestamp_at,
    time_text,
)


def make_overview_row(snapshot_id, total_cases):
    return (
        snapshot_id,
        timestamp_at(snapshot_id),
        0,
        json.dumps(dict.fromkeys(COUNTER_COLUMNS, total_cases)),
    )


class SteadyCounters:
    def __init__(self, value):
        self.value = value

    def get(self):
        return {"Area": "all", **dict.fromkeys(COUNTER_COLUMNS, self.value)}


def drain(spark, settings, job_name):
    with run_streaming_jobs(spark, settings, job_name) as jobs:
        jobs.drain()


@pytest.fixture
def lines(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "lines", TABLE_SCHEMAS["raw_lines"])


@pytest.fixture
def overviews(spark, tmp_path):
    return FileStreamSource(
        spark, tmp_path / "overviews", TABLE_SCHEMAS["stat_snapshots"]
    )


@pytest.fixture
def sources(lines, overviews):
    return {
        "lines": Endpoint("parquet", str(lines.folder)),
        "snapshots": Endpoint("parquet", str(overviews.folder)),
    }


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_environment_overrides_base_config_per_key():
    settings = load_settings("dev", {"aggregate": {"delay_seconds": 9}})
    options = settings.aggregate
    assert (options.window_seconds, options.idle_seconds, options.delay_seconds) == (
        20,
        5,
        9,
    )
    assert (settings.topic.format, load_settings().topic.format) == ("kafka", "text")


@pytest.mark.parametrize("environment", ["base", "moon", "../config/local"])
def test_unknown_environment_is_rejected(environment):
    with pytest.raises(ValueError, match="unknown environment"):
        load_settings(environment)


def test_unknown_job_and_setting_are_rejected(spark):
    with pytest.raises(ValueError, match="unknown job"), run_streaming_jobs(
        spark, load_settings(), "sweep"
    ):
        pass
    with pytest.raises(ValueError, match="window_secs"):
        load_settings("local", {"aggregate": {"window_secs": 1}})


def test_running_jobs_apply_new_snapshots_and_update_sql_table(
    spark, folder, lines, overviews, sources
):
    settings = build_folder_settings(folder, **sources)
    query = f"SELECT content, timestamp, total_cases_count FROM {settings.table_name}"
    with run_streaming_jobs(spark, settings) as jobs:
        lines.add(
            (1, 1, timestamp_at(2), "RT: #hi"),
            (2, 1, timestamp_at(1), "hi http://x"),
            (3, 1, timestamp_at(3), None),
            (4, 1, timestamp_at(20), "hi"),
        )
        jobs.drain()
        assert collect_sorted_rows(spark.sql(query)) == [
            (("hi", "hi"), time_text(1), None)
        ]
        overviews.add(
            make_overview_row(1, 7),
            make_overview_row(2, 8),
            make_overview_row(3, "N/A"),
        )
        lines.add((5, 1, timestamp_at(40), "still open"))
        jobs.drain()
        assert collect_sorted_rows(spark.sql(query)) == [(("hi",), time_text(20), 8)]


def test_reads_counters_from_service_client(spark, folder, lines, sources):
    service = Endpoint(
        "service", options={"client": f"{__name__}:SteadyCounters", "value": "+12"}
    )
    settings = build_folder_settings(folder, lines=sources["lines"], snapshots=service)
    lines.add((1, 1, timestamp_at(1), "hi"), (2, 1, timestamp_at(20), "later"))
    drain(spark, settings, "all")
    assert [
        row[3:]
        for row in collect_sorted_rows(open_document_store(spark, settings).read())
    ] == [(12,) * 8]


@pytest.mark.parametrize(("exactly_once", "copies"), [(False, 3), (True, 2)])
def test_jobs_stop_and_resume_independently(
    spark, folder, lines, sources, exactly_once, copies
):
    settings = build_folder_settings(
        folder, collect={"exactly_once": exactly_once}, **sources
    )
    lines.add((1, 1, timestamp_at(1), "hi"))
    drain(spark, settings, "collect")
    drain(spark, settings, "aggregate")
    lines.add(
        (1, 1, timestamp_at(1), "hi"),
        (2, 1, timestamp_at(1), "hi"),
        (3, 1, timestamp_at(20), "later"),
    )
    drain(spark, settings, "collect")
    assert open_document_store(spark, settings).read().count() == 0
    drain(spark, settings, "aggregate")
    assert collect_sorted_rows(
        open_document_store(spark, settings).read().select("content")
    ) == [(("hi",) * copies,)]


def test_text_lines_use_ingestion_time_and_are_read_once(spark, folder, tmp_path):
    input_dir = Path((folder / "text").create().path)
    settings = build_folder_settings(folder, lines=Endpoint("text", str(input_dir)))
    start_time = datetime.now(UTC) - timedelta(milliseconds=1)
    for filename, content in (("1.txt", "a\rb\r\n\nc\u2028d\n"), ("2.txt", "e")):
        (input_dir / filename).write_bytes(content.encode())
        drain(spark, settings, "collect")
    events = read_published(spark, settings.topic, EVENT).collect()
    assert sorted(event.tweet for event in events) == ["", "a\rb", "c\u2028d", "e"]
    assert all(
        start_time
        <= datetime.fromisoformat(f"{event.event_time}Z")
        <= datetime.now(UTC)
        for event in events
    )


def test_text_backlog_is_split_into_multiple_micro_batches(spark, folder, monkeypatch):
    monkeypatch.setattr("refrain.sources.lines.PLAIN_BATCH_BYTES", 500)
    input_dir = Path((folder / "text").create().path)
    for i in range(3):
        (input_dir / f"{i}.txt").write_text("flood\n" * 50)
    settings = build_folder_settings(folder, lines=Endpoint("text", str(input_dir)))
    drain(spark, settings, "collect")
    batch_counts_df = (
        read_published(spark, settings.topic, EVENT).groupBy("event_time").count()
    )
    assert [row["count"] for row in batch_counts_df.collect()] == [50] * 3


def test_streaming_jobs_require_work_dir(spark):
    with pytest.raises(ValueError, match="work_dir"):
        drain(spark, load_settings("dev"), "all")


@pytest.mark.parametrize(
    ("store_key", "windows"), [(["hash"], 1), (["hash", "timestamp"], 2), ([], 2)]
)
def test_aggregate_job_keeps_different_texts_with_same_hash(
    spark, folder, sources, store_key, windows
):
    events = [("early", 0), ("a", 21), ("b", 22), ("a", 23), ("open", 40)]
    payloads = [
        json.dumps({"tweet_hash": "h", "tweet": text, "event_time": time_text(second)})
        for text, second in events
    ]
    Path((folder / "topic").create().path, "values.txt").write_text("\n".join(payloads))
    settings = build_folder_settings(folder, store_key=store_key, **sources)
    drain(spark, settings, "aggregate")
    stored_rows = collect_sorted_rows(
        open_document_store(spark, settings).read().select("content")
    )
    assert stored_rows == [(("a", "b", "a"),), (("early",),)][:windows]


def test_settings_resolve_mappings_by_import_path():
    settings = load_settings(
        "local", {"mappings": {"topic_sink": "refrain.mappings:LABELLED_HASHES"}}
    )
    assert (
        settings.mappings.topic_sink.schema == "tweet_hash string"
        and settings.mappings.store_sink is None
    )
    for import_path in ("refrain.mappings:MISSING", "refrain.schemas:EVENT"):
        with pytest.raises(ValueError, match="bad settings"):
            load_settings("local", {"mappings": {"store_sink": import_path}})


def test_mappings_can_repair_events_and_rekey_documents(spark, folder, sources):
    events = [(None, "a", 1), (None, "b", 21), ("h", None, 22), ("h", "open", 40)]
    payloads = [
        json.dumps({"tweet_hash": key, "tweet": text, "event_time": time_text(second)})
        for key, text, second in events
    ]
    Path((folder / "topic").create().path, "values.txt").write_text(
        "\n".join([*payloads, "{bad"])
    )
    mappings = {
        "topic_source": TypedMapping(
            lambda _: {"tweet_hash": F.lit("h")}, "tweet_hash string"
        ),
        "store_sink": TypedMapping(
            lambda _: {"hash": F.element_at("content", -1)}, "hash string"
        ),
    }
    settings = build_folder_settings(folder, mappings=mappings, **sources)
    drain(spark, settings, "aggregate")
    assert collect_sorted_rows(spark.table(settings.table_name)) == [("a",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{settings.work_dir}/quarantine").select("value")
    ) == [("{bad",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{settings.work_dir}/quarantine-documents").select("hash")
    ) == [(None,)]


def test_aggregate_job_reads_topic_once(spark, folder, sources):
    with run_streaming_jobs(
        spark, build_folder_settings(folder, **sources), "aggregate"
    ) as jobs:
        assert len(jobs.runners["aggregate"].queries) == 1


def test_content_hash_mode_rejects_non_content_hashes(spark, folder, sources):
    value = json.dumps({"tweet_hash": "h", "tweet": "a", "event_time": time_text(1)})
    Path((folder / "topic").create().path, "values.txt").write_text(value)
    with pytest.raises(StreamingQueryException, match="no content hash"):
        drain(
            spark,
            build_folder_settings(
                folder, aggregate={"content_hashes": True}, **sources
            ),
            "aggregate",
        )


def test_exactly_once_requires_line_ids(spark, folder):
    settings = build_folder_settings(
        folder, lines=Endpoint("text", folder.path), collect={"exactly_once": True}
    )
    with pytest.raises(ValueError, match="line_id"):
        drain(spark, settings, "collect")


def test_aggregate_job_deduplicates_redelivered_events_by_id(spark, folder, sources):
    settings = build_folder_settings(
        folder, aggregate={"identity": "line_id"}, **sources
    )
    topic_dir = Path((folder / "topic").create().path)
    for i, events in enumerate(
        [[(1, 9), (None, 9), (None, 9)], [(1, 9), (2, 3)], [(2, 3), (3, 20)], [(1, 9)]]
    ):
        payloads = [
            {"line_id": line_id, "tweet_hash": "h", "event_time": time_text(second)}
            for line_id, second in events
        ]
        (topic_dir / f"{i}.txt").write_text("\n".join(map(json.dumps, payloads)))
        drain(spark, settings, "aggregate")
    stored_df = (
        open_document_store(spark, settings)
        .read()
        .selectExpr("size(content)", "timestamp")
    )
    assert collect_sorted_rows(stored_df) == [(4, time_text(3))]


def test_aggregate_job_can_wait_for_lagging_partition(spark, folder, tmp_path, sources):
    def make_record(record_id, partition, key, second):
        value = json.dumps(
            {
                "tweet_hash": key,
                "tweet": str(record_id),
                "event_time": time_text(second),
            }
        )
        return record_id, partition, record_id, timestamp_at(100), None, value

    topic = FileStreamSource(
        spark, tmp_path / "recorded", TABLE_SCHEMAS["topic_records"]
    )
    options = {"idle_seconds": 5, "content_hashes": False}
    settings = build_folder_settings(
        folder,
        topic=Endpoint("parquet", str(topic.folder)),
        aggregate=options,
        **sources,
    )
    with run_streaming_jobs(spark, settings, "aggregate") as jobs:
        topic.add(
            make_record(1, 0, "fast", 90),
            make_record(2, 1, "slow", 2),
            make_record(3, 1, None, 2),
        )
        jobs.drain()
        topic.add(make_record(4, 1, "slow", 1), make_record(5, 1, "slow", 20))
        jobs.drain()
    stored_df = (
        open_document_store(spark, settings)
        .read()
        .select("hash", "content", "timestamp")
    )
    assert collect_sorted_rows(stored_df) == [("slow", ("2", "4"), time_text(2))]
    quarantined_df = spark.read.parquet(f"{settings.work_dir}/quarantine")
    assert collect_sorted_rows(quarantined_df.select("record_id", "status")) == [
        (3, "no_hash")
    ]


def test_strict_aggregate_job_fails_on_bad_record(spark, folder, sources):
    Path((folder / "topic").create().path, "values.txt").write_text("{bad\n")
    with pytest.raises(StreamingQueryException, match="bad topic record"):
        drain(
            spark,
            build_folder_settings(folder, aggregate={"strict": True}, **sources),
            "aggregate",
        )
    assert spark.streams.active == []


def test_converts_kafka_rows_to_topic_records(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = from_kafka_rows(
        spark.createDataFrame(
            [(None, "é".encode(), "t", 2, 7, timestamp_at(1))], kafka_schema
        )
    )
    assert collect_sorted_rows(
        records_df.select(*arrival_order(Endpoint("kafka")), "value")
    ) == [(collected_timestamp_at(1), 2, 7, "é")]


def test_cli_stream_query_and_compact_commands(
    command_line, tmp_path, lines, overviews, capsys
):
    (tmp_path / "base.toml").write_text(
        'trigger_seconds = 0\ntable_name = "overridden"'
    )
    (tmp_path / "trial.toml").write_text(f"""
        table_name = "trial_messages"
        work_dir = "{tmp_path}/work"
        lines = {{ format = "parquet", path = "{lines.folder}" }}
        topic = {{ format = "text", path = "{tmp_path}/topic" }}
        snapshots = {{ format = "parquet", path = "{overviews.folder}" }}
        store = {{ format = "parquet", path = "{tmp_path}/store" }}
        """)
    lines.add(
        (1, 1, timestamp_at(1), '"good morning"'), (2, 1, timestamp_at(5), "good night")
    )
    env_args = ["--env", "trial", "--config-dir", tmp_path]
    command_line("stream", "--drain", "--set", "aggregate.window_seconds=5", *env_args)
    command_line("query", "SELECT content FROM trial_messages", *env_args)
    stdout = capsys.readouterr().out
    assert "[good morning]" in stdout and "good night" not in stdout

    command_line("compact", *env_args)
    assert any(
        entry.name.endswith(".compacted") for entry in (tmp_path / "store").iterdir()
    )


def test_cli_runs_job_by_name(spark, command_line, awkward_data, tmp_path, capsys):
    command_line("list")
    assert "resume_from_offsets" in capsys.readouterr().out
    command_line(
        "run",
        "resume_from_offsets",
        awkward_data,
        "--set",
        "start=earliest",
        "--save",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 600
    with pytest.raises(SystemExit, match="no setting speed"):
        command_line("run", "clean_text", awkward_data, "--set", "speed=9")

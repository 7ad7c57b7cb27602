import json
import unicodedata
from dataclasses import replace
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from refrain import plans
from refrain.endpoint import Endpoint
from refrain.operators.user_code import (
    Accumulator,
    accumulate_windows,
    make_arrow_udf,
    apply_mapping,
    with_service_response,
)
from refrain.schemas import TABLE_SCHEMAS
from refrain.sinks.keyed import KeyedTable
from refrain.sinks.store import upsert_stream
from refrain.sinks.topic import publish
from refrain.sources.lines import read_lines
from refrain.streaming.gate import WindowBuffer
from refrain.streaming.runner import StreamRunner
from tests.awkward_tables import write_tables
from tests.comparing import collect_sorted_rows, sql_rows
from tests.helpers import FileStreamSource, timestamp_at, collected_timestamp_at

CONCAT_ACCUMULATOR = Accumulator(
    inputs=["tweet"],
    state_type="letters array<string>",
    result_type="word string",
    start=lambda: ([],),
    add=lambda state, event: (state[0] + [event.tweet],),
    finish=lambda states: {"word": F.array_join(states["letters"], "")},
)


def test_mapping_is_noop_when_function_or_schema_is_missing(spark):
    df = spark.range(1)
    assert apply_mapping(df, mapping=lambda _: {}) is df
    assert apply_mapping(df, schema="x int") is df


def test_sources_and_sinks_accept_typed_mappings(spark, folder, tmp_path):
    source = FileStreamSource(spark, tmp_path / "lines", TABLE_SCHEMAS["raw_lines"])
    source.add((1, 1, timestamp_at(0), "a=1"), (2, 1, timestamp_at(0), "a=2"))
    split_udf = make_arrow_udf(
        lambda line: tuple(line.split("=")), "k string, v string"
    )
    endpoint = Endpoint("parquet", str(source.folder))
    pairs_df = read_lines(
        spark,
        endpoint,
        lambda lines_df: split_udf(lines_df["value"]),
        "k string, v int",
    )
    store = KeyedTable(folder / "store", "name string, doubled bigint", ["name"])

    def double_values(df):
        return {"name": F.upper(df["k"]), "doubled": df["v"] * 2}

    with StreamRunner(folder / "progress") as runner:
        upsert_stream(
            pairs_df,
            store,
            ["doubled"],
            folder / "quarantine",
            runner,
            mapping=double_values,
            schema=store.schema,
        )
        publish(
            pairs_df,
            Endpoint("text", (folder / "topic").path),
            runner,
            double_values,
            "doubled string",
        )
    assert collect_sorted_rows(store.read()) == [("A", 4)]
    published = "".join(
        file.read_text() for file in Path(folder.path, "topic").glob("*.txt")
    )
    assert list(map(json.loads, sorted(published.splitlines()))) == [
        {"doubled": "2"},
        {"doubled": "4"},
    ]


def test_arrow_udf_accepts_structs_and_returns_scalars(spark):
    sum_udf = make_arrow_udf(lambda record: record["a"] + sum(record["b"]), "bigint")
    assert collect_sorted_rows(
        spark.sql("SELECT 1 AS a, array(2, 3) AS b").select(sum_udf(F.struct("a", "b")))
    ) == [(6,)]


def test_case_folding(spark, tmp_path):
    texts = [None, "", "Straße", "Straße", " ﬁ① ", "İ😷", "e\u0301"]
    data_dir = write_tables(
        tmp_path,
        message_events=[
            (event_id, timestamp_at(0), None, text, None)
            for event_id, text in enumerate(texts)
        ],
    )
    expected = [
        (None, None),
        ("", 0),
        ("strasse", 7),
        ("strasse", 7),
        (" fi1 ", 5),
        ("i\u0307😷", 3),
        ("é", 1),
    ]
    assert [
        row[1:] for row in collect_sorted_rows(plans.custom_map(spark, data_dir))
    ] == expected


def test_case_folding_covers_every_event(spark, small_data):
    tweets = sql_rows(small_data, "SELECT event_id, tweet FROM message_events")
    expected = [
        (event_id, tweet and unicodedata.normalize("NFKC", tweet).casefold())
        for event_id, tweet in tweets
    ]
    assert (
        collect_sorted_rows(
            plans.custom_map(spark, small_data).select("event_id", "folded")
        )
        == expected
    )


def test_service_client_is_opened_and_closed_once_per_task(spark):
    open_count = spark.sparkContext.accumulator(0)
    close_count = spark.sparkContext.accumulator(0)

    class Client:
        def __init__(self):
            open_count.add(1)
            self.calls = 0

        def get(self):
            self.calls += 1
            return {"calls": self.calls, "undeclared": "ignored"}

        def close(self):
            close_count.add(1)

    enriched_df = with_service_response(
        spark.range(0, 50_000, 1, 2), Client, "calls int"
    )
    assert tuple(enriched_df.select(F.count("calls"), F.max("calls")).collect()[0]) == (
        50_000,
        3,
    )
    assert (open_count.value, close_count.value) == (2, 2)


def test_accumulator_with_merge_aggregates_large_group_in_order(spark):
    events_df = spark.range(3_000).selectExpr(
        "'h' AS tweet_hash",
        "id div 2000 AS arrival",
        "id",
        "string(id) AS tweet",
        "timestamp_seconds(0) AS event_ts",
    )
    mergeable_accumulator = replace(
        CONCAT_ACCUMULATOR, merge=lambda left, right: (left[0] + right[0],)
    )
    assert accumulate_windows(
        events_df, mergeable_accumulator, ["arrival", "id"]
    ).first().word == "".join(map(str, range(3_000)))


def test_accumulator_processes_stream_in_arrival_order(spark, folder, tmp_path):
    source = FileStreamSource(
        spark,
        tmp_path / "events",
        "tweet_hash string, n int, tweet string, event_ts timestamp",
    )
    results = []
    with StreamRunner(folder / "progress") as runner:
        WindowBuffer().start(
            source.stream,
            lambda closed_windows_df, _: results.extend(
                collect_sorted_rows(
                    accumulate_windows(closed_windows_df, CONCAT_ACCUMULATOR, ["n"])
                )
            ),
            runner,
        )
        source.add(("h", 2, "a", timestamp_at(1)), ("h", 1, "c", timestamp_at(9)))
        runner.drain()
        source.add(("h", 3, "t", timestamp_at(0)), ("h", 4, "s", timestamp_at(20)))
    assert results == [("h", collected_timestamp_at(0), "cat")]


def test_arrow_udf_preserves_nulls_regardless_of_pandas_string_dtype(spark):
    def is_null(text):
        # The option takes effect from the task's second batch and is reset after its last row.
        pd.set_option("future.infer_string", text != "last")
        return text is None

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts_df = session.sql("SELECT explode(array('a', 'b', NULL, 'last')) AS text")
    result_df = texts_df.select(make_arrow_udf(is_null, "boolean")("text"))
    assert [row[0] for row in result_df.collect()] == [False, False, True, False]

"""Approximate query results match the exact results within their error bounds."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest

from refrain import plans
from refrain.operators.sketches import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    get_frequent_items,
    probe_bloom_filter,
)
from refrain.sinks.batches import BatchTable
from refrain.streaming.runner import StreamRunner
from refrain.streaming.trends import start_heavy_hitters
from tests.comparing import collect_sorted_rows, sql_rows
from tests.helpers import FileStreamSource


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_messages(spark, data):
    exact_rows = sql_rows(
        data,
        """SELECT grain, date_trunc(grain, event_ts), count(*), count(DISTINCT tweet_hash)
           FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM usable_events) GROUP BY ALL""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_rows
    ]
    assert collect_sorted_rows(plans.approx_distinct_messages(spark, data)) == expected


def test_delay_quantiles(spark, data):
    exact_rows = sql_rows(
        data,
        """SELECT topic_partition, appended_at::DATE, list_sort(list(epoch_us(appended_at) - epoch_us(event_ts)))
           FROM ok_records GROUP BY ALL""",
    )
    for (*group_key, delays), row in zip(
        exact_rows,
        collect_sorted_rows(plans.approx_delay_quantiles(spark, data)),
        strict=True,
    ):
        count = len(delays)
        rank_tolerance = 0.002 * len(delays) + 1
        assert (*row[:3], row[6]) == (*group_key, count, delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:6]):
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_delay_quantiles_for_group_much_larger_than_sketch(spark, tmp_path):
    count = 200_000
    payload = json.dumps({"tweet_hash": "h", "event_time": "2024-01-01 00:00:00"})
    spark.range(0, count, 1, 4).selectExpr(
        "0L AS topic_partition",
        f"timestamp_micros(1704067200000000 + id * 7919 % {count} + 1) AS appended_at",
        f"'{payload}' AS value",
    ).write.parquet(str(tmp_path / "topic_records.parquet"))
    (row,) = collect_sorted_rows(plans.approx_delay_quantiles(spark, str(tmp_path)))
    assert (row[2], row[6]) == (count, count)
    assert row[3:6] == pytest.approx(
        [quantile * count for quantile in (0.5, 0.9, 0.99)], abs=0.002 * count + 1
    )


def test_heavy_hitters(spark, data):
    exact_counts = dict(
        sql_rows(data, "SELECT tweet_hash, count(*) FROM usable_events GROUP BY ALL")
    )
    total = sum(exact_counts.values())
    heavy_hitters = collect_sorted_rows(plans.approx_heavy_hitters(spark, data))
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in heavy_hitters
    }
    for key, estimate, total_events in heavy_hitters:
        assert (
            total_events == total
            and exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_heavy_hitter_summary_stays_bounded_across_restarts(spark, folder, tmp_path):
    source = FileStreamSource(spark, tmp_path / "events", "tweet_hash string")
    exact_counts = Counter()
    rng = random.Random(3)
    for run in range(3):
        hashes = (
            ["steady"] * 150
            + [f"burst {run}"] * 300
            + [f"rare {rng.randrange(200)}" for _ in range(550)]
        )
        exact_counts.update(hashes)
        source.add(*zip(hashes))
        with StreamRunner(folder / "progress") as runner:
            summaries = start_heavy_hitters(
                source.stream, folder / "summaries", runner, capacity=19
            )
    summary_rows = collect_sorted_rows(
        get_frequent_items(summaries.read_last(), min_share=0)
    )
    weights = Counter({item: weight for item, weight, _ in summary_rows})
    assert len(summary_rows) <= 19 and {total for _, _, total in summary_rows} == {
        3_000
    }
    assert all(
        0 <= count - weights[item] <= 3_000 / 20 for item, count in exact_counts.items()
    )


def test_store_membership(spark, data):
    exact_rows = sql_rows(
        data,
        """SELECT tweet_hash, count(*), tweet_hash IN (SELECT hash FROM stored_documents)
           FROM usable_events GROUP BY tweet_hash""",
    )
    approx_rows = collect_sorted_rows(plans.approx_store_membership(spark, data))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    confusion_matrix = Counter(
        (exact[2], approx[2]) for exact, approx in zip(exact_rows, approx_rows)
    )
    assert set(confusion_matrix) <= {(True, True), (False, True), (False, False)}
    assert (
        confusion_matrix[False, True]
        <= 0.02 * (confusion_matrix[False, True] + confusion_matrix[False, False]) + 5
    )


def test_bloom_filter_size_and_false_positive_rate(spark, folder):
    keys_df = spark.range(400_000).selectExpr(
        "id < 200000 AS stored", "CAST(id AS string) AS key"
    )
    filter_table = BatchTable(folder, BLOOM_FILTER_SCHEMA)
    filter_table.append(build_bloom_filter(keys_df.filter("stored"), "key"))
    assert (
        sum(
            file.stat().st_size
            for file in Path(folder.path).rglob("*")
            if file.is_file()
        )
        <= 3 * 200_000
    )
    probed_df = probe_bloom_filter(keys_df, "key", filter_table.read(), "maybe")
    positive_counts = dict(
        probed_df.filter("maybe").groupBy("stored").count().collect()
    )
    assert (
        positive_counts[True] == 200_000 and positive_counts[False] <= 0.005 * 200_000
    )

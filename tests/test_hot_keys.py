"""Test that the operators that split hot keys match simple per-key reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from refrain import plans
from refrain.operators import groups, ordered, throttle
from refrain.plans.statements import load_statements
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.helpers import timestamp_at, collected_timestamp_at


@pytest.mark.parametrize("slices", [1, 7, 200])
def test_sliced_scan_matches_sequential_scan_per_key(spark, slices):
    rng = random.Random(slices)
    rows = [
        (rng.choice("hhhhabc"), n**6, rng.choice([None, rng.randrange(1000)]))
        for n in range(300)
    ]
    expected = []
    for key, position, _ in rows:
        preceding_rows = [row for row in rows if row[0] == key and row[1] < position]
        following_positions = [
            row[1] for row in rows if row[0] == key and row[1] > position
        ]
        preceding_max = max(
            (row[2] for row in preceding_rows if row[2] is not None), default=None
        )
        previous_position = preceding_rows[-1][1] if preceding_rows else None
        expected.append(
            (
                key,
                position,
                len(preceding_rows),
                preceding_max,
                previous_position,
                min(following_positions, default=None),
            )
        )

    position = F.col("position")
    input_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, position bigint, value int"
    )
    result_df = ordered.with_ordered_measures(
        ordered.with_quantile_slices(input_df, "position", count=slices),
        ["key"],
        ["position"],
        earlier=ordered.count_before(),
        best=ordered.max_before(F.col("value")),
        before=ordered.lag_value(position),
        after=ordered.lead_value(position),
    )
    assert collect_sorted_rows(result_df.drop("value")) == sorted(expected)


def test_slices_are_balanced_and_ordered_despite_outliers_and_ties(spark):
    position_expr = "CASE WHEN id = 1 THEN 9000000000000000000 WHEN id % 3 = 0 THEN 5000 ELSE id END AS position"
    sliced_df = ordered.with_quantile_slices(
        spark.range(10_000).selectExpr(position_expr, "id"), "position", "id", count=20
    )
    slice_ids = [row[2] for row in collect_sorted_rows(sliced_df)]
    assert slice_ids == sorted(slice_ids) and max(Counter(slice_ids).values()) <= 800


def test_group_totals_are_added_to_every_row(spark):
    rows = [("hot" if n % 3 else f"k{n % 40}", n) for n in range(600)]
    count_by_key = Counter(key for key, _ in rows)
    min_by_key = {key: n for key, n in reversed(rows)}
    result_df = groups.with_group_totals(
        spark.createDataFrame(rows, "key string, n int"),
        "key",
        "n",
        size=(F.sum, F.lit(1)),
        first=(F.min, "n"),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, n, count_by_key[key], min_by_key[key]) for key, n in rows
    )


@pytest.mark.parametrize("span_seconds", [15, 1_300, 30_000])
def test_throttle_matches_sequential_scan_per_message(spark, span_seconds):
    rng = random.Random(span_seconds)
    events = [
        (rng.choice("hhhhhhab"), n, 595 + rng.randrange(2 * span_seconds) / 2)
        for n in range(700)
    ]
    state = defaultdict(lambda: (None, 0), h=(590, 4), a=(10, 1))
    initial_state = [
        (key, int(timestamp_at(second).timestamp()) * 10**6, suppressed)
        for key, (second, suppressed) in state.items()
    ]
    expected = []
    for key, event_id, second in sorted(events, key=lambda event: (event[2], event[1])):
        last_emitted, suppressed = state[key]
        if last_emitted is None or second >= last_emitted + 20:
            expected.append((event_id, key, collected_timestamp_at(second), suppressed))
            state[key] = second, 0
        else:
            state[key] = last_emitted, suppressed + 1

    event_rows = [
        (key, event_id, timestamp_at(second)) for key, event_id, second in events
    ]
    throttled = throttle.throttle(
        spark.createDataFrame(
            event_rows, "tweet_hash string, event_id bigint, arrived_at timestamp"
        ),
        spark.createDataFrame(initial_state, throttle.THROTTLE_STATE_SCHEMA),
    )
    assert collect_sorted_rows(throttle.get_emitted_events(throttled)) == sorted(
        expected
    )
    final_state_df = throttle.get_throttle_state(throttled).withColumn(
        "passed_us", F.timestamp_micros("passed_us")
    )
    assert collect_sorted_rows(final_state_df) == sorted(
        (key, collected_timestamp_at(second), suppressed)
        for key, (second, suppressed) in state.items()
    )


def test_throttle_prunes_expired_state_without_suppressed_events(spark):
    state_rows = [
        ("over", 0, 0),
        ("holding", 0, 2),
        ("running", 1, 0),
        ("newest", 20 * 10**6, 0),
    ]
    assert collect_sorted_rows(
        throttle.prune_throttle_state(
            spark.createDataFrame(state_rows, throttle.THROTTLE_STATE_SCHEMA)
        )
    ) == sorted(state_rows[1:])


@pytest.mark.parametrize("job", ["enrich_as_of", "resume_from_offsets", "hashtag_rank"])
def test_results_match_sql_with_zero_broadcast_threshold(
    spark, awkward_data, monkeypatch, job
):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 0)
    assert_same_table(
        getattr(plans, job)(spark, awkward_data).toArrow(),
        run_sql(awkward_data, load_statements()[job]),
    )

"""Test that models beat their baselines on held-out data without leaking future data."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import product
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from refrain import plans
from refrain.learning import themes
from refrain.learning.models import load_model, save_model
from refrain.plans.analysis.models import CUTOFF
from tests.awkward_tables import write_tables
from tests.comparing import collect_sorted_rows, sql_rows
from tests.helpers import measure_shuffle_bytes

NOON = CUTOFF.replace(tzinfo=None) + timedelta(hours=12)
WINDOW_COUNTS_SQL = """SELECT tweet_hash, window_start, count(*),
                    (lead(window_start) OVER (PARTITION BY tweet_hash ORDER BY window_start) = window_end) IS TRUE
             FROM usable_events GROUP BY tweet_hash, window_start, window_end"""
HOURLY_COUNTS_SQL = (
    "SELECT date_trunc('hour', event_ts), count(*) FROM usable_events GROUP BY ALL"
)


@pytest.fixture(scope="module")
def until_noon(spark, medium_data, tmp_path_factory):
    """Copy the events and snapshots of medium_data, excluding those at or after noon on the last day."""

    def read_rows(table_name):
        return [
            tuple(row.values())
            for row in pq.read_table(f"{medium_data}/{table_name}.parquet").to_pylist()
        ]

    return write_tables(
        tmp_path_factory.mktemp("until-noon"),
        message_events=[
            row for row in read_rows("message_events") if (row[4] or "") < str(NOON)
        ],
        stat_snapshots=[
            row
            for row in read_rows("stat_snapshots")
            if row[1].replace(tzinfo=None) < NOON
        ],
    )


def test_repeat_prediction(spark, medium_data, until_noon):
    cutoff = CUTOFF.replace(tzinfo=None)
    windows = sql_rows(medium_data, WINDOW_COUNTS_SQL)
    predictions = collect_sorted_rows(plans.repeat_prediction(spark, medium_data))
    assert [row[:4] for row in predictions] == [
        row for row in windows if row[1] >= cutoff
    ]

    base_rate = mean(
        row[3] for row in windows if row[1] + timedelta(seconds=20) < cutoff
    )
    assert mean((row[4] - row[3]) ** 2 for row in predictions) <= 0.9 * mean(
        (base_rate - row[3]) ** 2 for row in predictions
    )

    morning_probabilities = [row[4] for row in predictions if row[1] < NOON]
    assert [
        row[4]
        for row in collect_sorted_rows(plans.repeat_prediction(spark, until_noon))
    ] == pytest.approx(morning_probabilities)


def test_volume_forecast(spark, medium_data, until_noon, folder):
    counts = Counter(dict(sql_rows(medium_data, HOURLY_COUNTS_SQL)))
    hours = [
        CUTOFF.replace(tzinfo=None) + timedelta(hours=offset)
        for offset in range(-72, 24)
    ]
    forecasts = collect_sorted_rows(
        plans.volume_forecast(spark, medium_data, folder.path)
    )
    assert [row[:2] for row in forecasts] == [
        (hour, counts[hour]) for hour in hours[72:]
    ]

    baseline = mean(counts[hour] for hour in hours[:72])
    assert mean(abs(row[2] - row[1]) for row in forecasts) <= 0.8 * mean(
        abs(baseline - row[1]) for row in forecasts
    )

    truncated_forecasts = collect_sorted_rows(plans.volume_forecast(spark, until_noon))
    assert [row[2] for row in truncated_forecasts[:13]] == pytest.approx(
        [row[2] for row in forecasts[:13]]
    )
    assert load_model(folder / "volume_model").stages[-1].numFeatures > 0


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_models_handle_edge_case_and_empty_data(spark, request, data):
    data = request.getfixturevalue(data)
    assert all(
        0 <= row.probability <= 1
        for row in plans.repeat_prediction(spark, data).collect()
    )
    forecasts = [row.forecast for row in plans.volume_forecast(spark, data).collect()]
    assert len(forecasts) == 24 and all(
        0 <= forecast < math.inf for forecast in forecasts
    )
    assert collect_sorted_rows(
        plans.message_themes(spark, data).groupBy("hour_start").sum("event_count")
    ) == sql_rows(data, HOURLY_COUNTS_SQL)


def test_repeat_prediction_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, message_events=[(1, CUTOFF, "h", None, "2024-03-01 00:00:00")]
    )
    assert [
        row[2:] for row in collect_sorted_rows(plans.repeat_prediction(spark, data_dir))
    ] == [(1, False, 0.5)]


def test_saved_theme_model_assigns_unseen_messages_to_ground_truth_themes(
    spark, folder
):
    rng = random.Random(4)
    stems = ["sea", "farm", "гора", "そら"]

    def generate_messages(count_per_theme):
        # Synthetic texts: five words from one theme plus stop words shared by all themes.
        for stem in stems * count_per_theme:
            words = [stem + "".join(rng.choices("abcdefg", k=2)) for _ in range(5)]
            yield stem, " ".join(words + rng.choices(["the", "and", "of"], k=3))

    schema = "planted string, message string"
    save_model(
        themes.fit_theme_model(
            spark.createDataFrame(list(generate_messages(200)), schema), themes=4
        ),
        folder,
    )
    holdout_df = spark.createDataFrame(
        [*generate_messages(50), ("none", "the 😷"), ("none", "")], schema
    )
    predictions = themes.with_theme(holdout_df, load_model(folder, themes.ThemeModel))
    predictions = predictions.groupBy("planted", "keywords").count().collect()
    assert {row.keywords for row in predictions if row.planted == "none"} == {None}
    correct_counts = [
        row["count"]
        for row in predictions
        if row.keywords and row.keywords.count(row.planted) == 8
    ]
    assert sum(correct_counts) >= 0.95 * 200


def test_themes_are_learned_from_rare_words_in_large_vocabulary(spark):
    rng = random.Random(5)
    suffixes = ["".join(letters) for letters in product("abcdefghij", repeat=4)]
    # Synthetic texts. Only words with a low document frequency identify a theme; each filler word is far more common.
    rows = [
        (
            stem,
            " ".join(
                [stem + suffix for suffix in rng.sample(suffixes, 20)]
                + rng.sample(suffixes[:600], 2)
            ),
        )
        for stem in ["sea", "farm", "hill", "sky"] * 2_500
    ]
    messages_df = spark.createDataFrame(rows, "planted string, message string")
    model = themes.fit_theme_model(messages_df, themes=4)
    assert model.counts.select("word").distinct().count() > 30_000
    top_groups = (
        themes.with_theme(messages_df, model)
        .groupBy("planted", "theme")
        .count()
        .orderBy(F.desc("count"))
        .take(4)
    )
    assert len({row.theme for row in top_groups}) == 4 and sum(
        row["count"] for row in top_groups
    ) >= 0.95 * len(rows)


@pytest.fixture(scope="module")
def themed_messages(spark):
    rng = random.Random(6)
    suffixes = ["".join(letters) for letters in product("abcdefgh", repeat=2)]
    # Synthetic texts: ten common words and one rarer word from the same theme.
    rows = [
        (
            " ".join(
                stem + suffix
                for suffix in rng.sample(suffixes[:40], 10)
                + rng.sample(suffixes[40:], 1)
            ),
        )
        for stem in ["sea", "farm", "hill", "sky"] * 5_000
    ]
    return spark.createDataFrame(rows, "message string")


def test_extra_spectral_round_does_not_reshuffle_messages(spark, themed_messages):
    def measure_fit_shuffle_bytes(rounds):
        options = themes.ThemeOptions(spectral_rounds=rounds)
        return measure_shuffle_bytes(
            spark, lambda: themes.fit_theme_model(themed_messages, 4, options)
        )[1]

    assert 0 < measure_fit_shuffle_bytes(2) < 1.2 * measure_fit_shuffle_bytes(1)


def test_fitting_shuffles_texts_only_once(spark):
    rng = random.Random(7)
    # Digit-only synthetic texts yield no words, so only the texts themselves are shuffled.
    messages_df = spark.createDataFrame(
        [(str(rng.getrandbits(3_000)),) for _ in range(500)], "message string"
    )
    _, single_shuffle_bytes = measure_shuffle_bytes(spark, messages_df.distinct().count)
    _, fit_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: themes.fit_theme_model(messages_df)
    )
    assert 0 < fit_shuffle_bytes < 1.2 * single_shuffle_bytes


def test_results_are_unchanged_when_vocabulary_exceeds_broadcast_threshold(
    themed_messages, monkeypatch
):
    def fit_and_predict():
        model = themes.fit_theme_model(
            themed_messages, 4, themes.ThemeOptions(spectral_rounds=1)
        )
        return collect_sorted_rows(model.counts), collect_sorted_rows(
            themes.with_theme(themed_messages, model)
        )

    expected = fit_and_predict()
    monkeypatch.setattr(themes, "BROADCAST_BYTES", 15_000)
    assert fit_and_predict() == expected

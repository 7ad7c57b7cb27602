"""Jobs that train, save and apply models."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.learning import forecast, repeats, themes
from refrain.learning.models import load_model, save_model
from refrain.plans.inputs import load_snapshots
from refrain.sources.tables import read_table
from refrain.storage import job_folder, materialize

# Train/test split: models are trained on data before this time and evaluated on the rest.
CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)


def repeat_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return the predicted repeat probability and actual outcome for each message window from ``cutoff`` on."""
    model_folder = job_folder(spark, "repeats", out_dir) / "repeat_model"
    features = materialize(
        repeats.build_window_features(read_table(spark, data_dir, "message_events"))
    )
    save_model(repeats.fit_repeat_model(features, cutoff), model_folder)
    predictions = load_model(model_folder).transform(
        features.filter(F.col("window_start") >= cutoff)
    )
    return predictions.select(
        "tweet_hash", "window_start", "copies", "repeated", "probability"
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Forecast volume one hour ahead for the day starting at ``cutoff``, training on the previous three days."""
    events = read_table(spark, data_dir, "message_events")
    snapshots = load_snapshots(spark, data_dir)
    start = cutoff - timedelta(days=3)
    end = cutoff + timedelta(days=1)
    features = materialize(
        forecast.build_hourly_features(events, snapshots, start, end)
    )
    model = forecast.fit_volume_model(features.filter(F.col("hour_start") < cutoff))
    save_model(model, job_folder(spark, "forecast", out_dir) / "volume_model")
    return forecast.forecast_volume(
        model, features.filter(F.col("hour_start") >= cutoff)
    )


def message_themes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    theme_count: int = 16,
) -> DataFrame:
    """Fit a theme model and return hourly volume per theme, enriched with the case counters.

    Messages with no informative terms get a null theme, so hourly totals still include every event.
    """
    message_counts = materialize(
        themes.count_hourly_messages(read_table(spark, data_dir, "message_events"))
    )
    model = themes.fit_theme_model(message_counts, theme_count)
    if model:
        save_model(model, job_folder(spark, "themes", out_dir) / "theme_model")
    return themes.aggregate_hourly_theme_volume(
        themes.with_theme(message_counts, model), load_snapshots(spark, data_dir)
    )

"""Predict at window close whether a message will recur in the next window."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    add_seconds,
)
from refrain.operators.events import filter_usable_events
from refrain.operators.windows import TWENTY_SECONDS, TumblingWindows

_RECENT_WINDOWS = 15

# To avoid leakage, features use only the current and earlier windows of the same message.
_FEATURES = {
    "size": "ln(copies)",
    "has_repeats": "double(copies > 1)",
    "last_offset": "last_offset",
    "still_running": "if(copies > 1, last_offset, 0)",
    "continues": "continues",
    "recent_size": "ln(recent_copies)",
    "age": "ln(windows_so_far)",
    "repeat_odds": "ln((continued_so_far + 0.5) / (windows_so_far - continued_so_far + 3))",
}


def build_window_features(
    events: DataFrame, windows: TumblingWindows = TWENTY_SECONDS
) -> DataFrame:
    """Build ``copies``, the ``repeated`` label (recurs in the next window) and the features per hash and window."""
    window_counts = windows.count(
        filter_usable_events(events), F.max("event_ts").alias("last_ts")
    )
    window_spec = Window.partitionBy("tweet_hash").orderBy("number")
    window_index = F.col("number")
    history = (
        window_counts.withColumn(
            "number", period_index("window_start", windows.seconds)
        )
        .withColumns(
            {
                "repeated": F.lead(window_index)
                .over(window_spec)
                .eqNullSafe(window_index + 1),
                "continues": F.lag(window_index)
                .over(window_spec)
                .eqNullSafe(window_index - 1)
                .cast("int"),
                "last_offset": micros_between("window_start", "last_ts")
                / (windows.seconds * MICROS_PER_SECOND),
                "recent_copies": F.sum("copies").over(
                    window_spec.rangeBetween(-_RECENT_WINDOWS, 0)
                ),
                "windows_so_far": F.row_number().over(window_spec),
            }
        )
        .withColumn("continued_so_far", F.sum("continues").over(window_spec))
    )
    feature_exprs = [
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    ]
    return history.selectExpr(
        "tweet_hash", "window_start", "copies", "repeated", *feature_exprs
    )


def fit_repeat_model(
    features: DataFrame, cutoff: datetime, windows: TumblingWindows = TWENTY_SECONDS
) -> PipelineModel:
    """Fit a logistic regression that adds ``probability``, training on windows whose next window ended by ``cutoff``.

    If the training data lacks either class, fall back to a constant model that predicts the smoothed base rate.
    """
    train_df = features.filter(
        add_seconds("window_start", 2 * windows.seconds) <= cutoff
    )
    example_count, positive_count = train_df.select(
        F.count("*"), F.count_if("repeated")
    ).first()
    if positive_count in (0, example_count):
        base_rate = (positive_count + 1) / (example_count + 2)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {base_rate}D AS probability FROM __THIS__"
                )
            ]
        )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3, predictionCol="probability"
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("repeated").cast("double"))
    )

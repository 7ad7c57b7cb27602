"""Forecast the next hour's event volume."""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.times import HOUR, MICROS_PER_SECOND, period_index
from refrain.operators.enrich import Snapshots
from refrain.operators.events import filter_usable_events

_DAY_ANGLE = f"hour * {math.tau / 24}D"

# Daily seasonality, plus the previous hour's event volume and case growth. Counts are log-transformed
# so that a single spike does not dominate the fit.
_FEATURES = {
    "day_sine": f"sin({_DAY_ANGLE})",
    "day_cosine": f"cos({_DAY_ANGLE})",
    "half_day_sine": f"sin(2 * {_DAY_ANGLE})",
    "half_day_cosine": f"cos(2 * {_DAY_ANGLE})",
    "previous_level": "log1p(zeroifnull(previous_count))",
    "case_growth": "log1p(greatest(double(total_cases_count) - cases_before, 0))",
}

# Cap on the predicted log count, well above any realistic volume, so that extreme extrapolations stay finite.
_MAX_LOG_VOLUME = 40.0


def build_hourly_features(
    events: DataFrame, snapshots: Snapshots, start: datetime, end: datetime
) -> DataFrame:
    """Build one row per hour in ``[start, end)`` with its ``event_count`` and the features known before it began."""
    hours = events.sparkSession.range(
        int(start.timestamp()) // HOUR, int(end.timestamp()) // HOUR
    ).toDF("hour")
    counts = (
        filter_usable_events(events)
        .groupBy(period_index("event_ts", HOUR).alias("own_hour"))
        .count()
    )
    volumes = (
        counts.selectExpr(
            "stack(2, own_hour, count, 0L, own_hour + 1, 0L, count) AS (hour, own, previous)"
        )
        .groupBy("hour")
        .agg(
            F.sum("own").alias("event_count"), F.sum("previous").alias("previous_count")
        )
    )
    hourly_volumes = hours.join(volumes, "hour", "left")

    def cutoff_before(hour_expr: str) -> Column:
        return F.expr(
            f"timestamp_micros(({hour_expr}) * {HOUR * MICROS_PER_SECOND} - 1)"
        )

    with_lagged_cases = snapshots.attach_as_of(
        hourly_volumes, cutoff_before("hour - 1")
    ).selectExpr(*hourly_volumes.columns, "total_cases_count AS cases_before")
    return snapshots.attach_as_of(with_lagged_cases, cutoff_before("hour")).selectExpr(
        f"timestamp_seconds(hour * {HOUR}) AS hour_start",
        "zeroifnull(event_count) AS event_count",
        *[f"{expression} AS {name}" for name, expression in _FEATURES.items()],
    )


def fit_volume_model(features: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ``log1p(event_count)`` on the features."""
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LinearRegression(solver="normal", regParam=0.02, predictionCol="level"),
    ]
    return Pipeline(stages=stages).fit(
        features.withColumn("label", F.log1p("event_count"))
    )


def forecast_volume(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each hour's actual ``event_count`` and its ``forecast``, clipped to be finite and non-negative."""
    log_volume = F.least(F.greatest("level", F.lit(0.0)), F.lit(_MAX_LOG_VOLUME))
    return model.transform(features).select(
        "hour_start", "event_count", F.expm1(log_volume).alias("forecast")
    )

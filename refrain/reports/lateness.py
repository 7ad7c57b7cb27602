"""Late data analysis for tuning the watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.times import MICROS_PER_SECOND, micros_between
from refrain.operators.events import filter_usable_events
from refrain.operators.groups import aggregate_cases
from refrain.operators.ordered import (
    max_before,
    with_ordered_measures,
    with_quantile_slices,
)
from refrain.operators.windows import TWENTY_SECONDS, TumblingWindows
from refrain.schemas import EVENT_ORDER

CANDIDATE_DELAYS = (0, 1, 5, 20, 60, 600, 3_600, 86_400)


def compute_losses_by_delay(
    events: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    windows: TumblingWindows = TWENTY_SECONDS,
) -> DataFrame:
    """Count the events and groups dropped for each delay in seconds, assuming the watermark updates on every event.

    An event's lateness relative to its window end is independent of the delay, so all delays are evaluated in one pass.
    """
    usable_events = filter_usable_events(with_quantile_slices(events, *EVENT_ORDER))
    with_max_event_time = with_ordered_measures(
        usable_events, [], EVENT_ORDER, high_mark=max_before(F.col("event_ts"))
    )
    lateness_us = micros_between(windows.end(), "high_mark")
    window_counts = windows.count(
        with_max_event_time,
        *[
            F.count_if(lateness_us >= delay * MICROS_PER_SECOND).alias(f"lost_{delay}")
            for delay in delays
        ],
    )
    metric_exprs = [f"""{delay}L AS delay_seconds,
            zeroifnull(sum(copies)) AS event_count,
            zeroifnull(sum(lost_{delay})) AS lost_events,
            count_if(lost_{delay} > 0) AS damaged_groups,
            count_if(lost_{delay} = copies) AS lost_groups""" for delay in delays]
    return aggregate_cases(window_counts, [], metric_exprs)

"""Throttle messages by emitting one copy and suppressing duplicates for a cooldown period.

Each emission depends on the previous one, so a message's events must be processed in order. A hot key is too
large for one task, so time is partitioned into slices. A slice's possible entry points (its first emission)
are bounded by its first cooldown, and each slice computes the exit state for every entry point in parallel.
Chaining those few transitions gives each slice its actual initial state, and then all slices are processed in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.times import MICROS_PER_SECOND, period_index
from refrain.operators.rows import with_expensive_column

THROTTLE_STATE_SCHEMA = "tweet_hash string, passed_us bigint, held bigint"

_COOLDOWNS_PER_SLICE = 30

# A slice's exit state for each possible entry point. A step's `next` indexes the first step after its cooldown.
_EXIT_STATES_SQL = f"""
    transform(
        transform(
            sequence(0, least(steps[0].next, size(steps) - 1)),
            entry -> aggregate(
                sequence(1, least(size(steps), {_COOLDOWNS_PER_SLICE})),
                steps[entry],
                (step, hop) -> coalesce(get(steps, step.next), step))),
        (last, entry) -> named_struct(
            'entry_us', steps[entry].at_us, 'passed_us', last.at_us, 'held', copies - last.earlier - 1))
"""
# Deduplicate consecutive entry points with the same exit state, keeping the latest.
_DISTINCT_EXIT_STATES_SQL = "filter(exits, (exit, place) -> NOT exit.passed_us <=> get(exits, place + 1).passed_us)"

# The state before each of a message's slices, and after the last. A cooldown may cover all steps of a slice.
_SLICE_STATES_SQL = """
    aggregate(slices, array(initial), (states, part) -> array_append(states, coalesce(
        get(
            transform(
                filter(part.exits, exit -> (exit.entry_us < element_at(states, -1).passed_us + {pause}) IS NOT TRUE),
                exit -> named_struct('passed_us', exit.passed_us, 'held', exit.held)),
            0),
        named_struct(
            'passed_us', element_at(states, -1).passed_us, 'held', element_at(states, -1).held + part.copies))))
"""

# The steps that a slice emits, given its initial state.
_EMITTED_STEPS_SQL = f"""
    array_compact(aggregate(
        sequence(1, least(size(steps), {_COOLDOWNS_PER_SLICE})),
        array(get(filter(steps, step -> (step.at_us < passed_us + {{pause}}) IS NOT TRUE), 0)),
        (passing, hop) -> array_append(passing, get(steps, element_at(passing, -1).next))))
"""


def throttle(
    events: DataFrame, previous_state: DataFrame, cooldown_seconds: int = 20
) -> DataFrame:
    """Throttle events, resuming from ``previous_state``. See ``get_emitted_events`` and ``get_throttle_state``.

    Returns one row per message and slice with its initial state and emitted steps (``passing``), plus one row
    per message with a null slice for the final state.
    """
    cooldown_us = cooldown_seconds * MICROS_PER_SECOND
    slices = _build_slices(events, cooldown_seconds)
    exit_states = with_expensive_column(slices, "exits", F.expr(_EXIT_STATES_SQL))
    transitions = exit_states.selectExpr(
        "tweet_hash",
        f"struct(slice, copies, {_DISTINCT_EXIT_STATES_SQL} AS exits) AS part",
    )
    messages = (
        transitions.unionByName(previous_state, allowMissingColumns=True)
        .groupBy("tweet_hash")
        .agg(
            F.sort_array(F.collect_list("part")).alias("slices"),
            F.expr(
                "named_struct('passed_us', max(passed_us), 'held', coalesce(max(held), 0))"
            ).alias("initial"),
        )
    )
    states = messages.withColumn(
        "initial", F.col("initial").cast("struct<passed_us:bigint,held:bigint>")
    ).selectExpr(
        "tweet_hash",
        f"inline(arrays_zip(slices.slice, {_SLICE_STATES_SQL.format(pause=cooldown_us)})) AS (slice, state)",
    )
    slices_with_state = states.select("tweet_hash", "slice", "state.*").join(
        slices, ["tweet_hash", "slice"], "left"
    )
    emitted_steps = F.expr(_EMITTED_STEPS_SQL.format(pause=cooldown_us)).alias(
        "passing"
    )
    return slices_with_state.select(
        "tweet_hash", "slice", "passed_us", "held", emitted_steps
    )


def get_emitted_events(throttled: DataFrame) -> DataFrame:
    """Return the emitted events, each with the number of duplicates suppressed since the previous emission."""
    events_sql = """
        transform(passing, (step, place) -> named_struct(
            'event_id', step.event_id,
            'tweet_hash', tweet_hash,
            'arrived_at', timestamp_micros(step.at_us),
            'suppressed_before', step.earlier - coalesce(get(passing, place - 1).earlier + 1, -held)))
    """
    return throttled.selectExpr(f"inline({events_sql})")


def get_throttle_state(throttled: DataFrame) -> DataFrame:
    """Return each message's last emission time and the number of duplicates suppressed since then."""
    return throttled.filter("slice IS NULL").select("tweet_hash", "passed_us", "held")


def prune_throttle_state(state: DataFrame, cooldown_seconds: int = 20) -> DataFrame:
    """Drop state rows with an expired cooldown and no suppressed duplicates. They do not affect later events."""
    now_us = state.select(F.max("passed_us")).scalar()
    return state.filter(
        (F.col("held") > 0)
        | (F.col("passed_us") + cooldown_seconds * MICROS_PER_SECOND > now_us)
    )


def _build_slices(events: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Count ``copies`` per message and slice, and build one step per timestamp with the slice's ``earlier`` count."""
    timestamp_counts = events.groupBy(
        "tweet_hash",
        period_index("arrived_at", cooldown_seconds * _COOLDOWNS_PER_SLICE).alias(
            "slice"
        ),
        F.unix_micros("arrived_at").alias("at_us"),
    ).agg(F.min("event_id").alias("event_id"), F.count("*").alias("copies"))
    slice_window = "PARTITION BY tweet_hash, slice ORDER BY at_us"
    cooldown_frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {cooldown_seconds * MICROS_PER_SECOND - 1} FOLLOWING"
    steps = timestamp_counts.selectExpr(
        "*",
        f"sum(copies) OVER ({slice_window}) - copies AS earlier",
        f"int(count(*) OVER ({slice_window} {cooldown_frame})) AS next",
    )
    return steps.groupBy("tweet_hash", "slice").agg(
        F.sort_array(
            F.collect_list(F.struct("at_us", "event_id", "earlier", "next"))
        ).alias("steps"),
        F.sum("copies").alias("copies"),
    )

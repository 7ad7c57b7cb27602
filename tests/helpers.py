"""Test helpers for timestamps, streaming sources and running small jobs concurrently."""

import uuid
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refrain.sources.replay import Replay
from refrain.storage import Folder
from tests.awkward_tables import write_rows

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``BASE_TIME``, for use in input rows."""
    return BASE_TIME + timedelta(seconds=seconds)


def collected_timestamp_at(seconds: float) -> datetime:
    """Return ``timestamp_at(seconds)`` as naive UTC, matching the output of ``collect_sorted_rows``."""
    return timestamp_at(seconds).replace(tzinfo=None)


def time_text(seconds: float) -> str:
    return timestamp_at(seconds).strftime("%Y-%m-%d %H:%M:%S.%f")


def apply(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Apply a column function to each text and collect the results."""
    df = spark.createDataFrame([(text,) for text in texts], "value string").coalesce(1)
    return [row[0] for row in df.select(function(df["value"])).collect()]


def assert_column_results(
    spark: SparkSession, function: Callable[[Column], Column], cases: dict
) -> None:
    """Assert that a column function maps each key of ``cases`` to its value."""
    actual = dict(zip(cases, apply(spark, function, cases)))
    assert actual == cases, {
        text: result for text, result in actual.items() if result != cases[text]
    }


def build_equal_batch_replay(rows: DataFrame, column: str, folder: Folder) -> Replay:
    """Build a replay of five evenly sized batches. Rows with the same timestamp may be split across batches."""
    return Replay(
        rows, F.ntile(5).over(Window.orderBy(column, rows.columns[0])), folder
    )


class FileStreamSource:
    """A Parquet streaming source that tests append to one file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, ddl: str):
        folder.mkdir(parents=True)
        self.folder, self.ddl = folder, ddl
        self.stream: DataFrame = spark.readStream.schema(ddl).parquet(str(folder))

    def add(self, *rows: tuple) -> None:
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.ddl,
            list(rows),
        )


def run_concurrently[Case: Hashable](
    spark: SparkSession,
    cases: Iterable[Case],
    run_case: Callable[[SparkSession, Case], object],
) -> dict[Case, Future]:
    """Run each case in its own SparkSession. Small jobs mostly wait, so running them concurrently is much faster."""

    def run_in_new_session(case: Case) -> object:
        return run_case(spark.newSession(), case)

    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_in_new_session, case) for case in cases}


def measure_shuffle_bytes[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``action`` and return its result with the total shuffle write bytes of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = map(store.lastStageAttempt, filter(tracker.getStageInfo, stages))
    return result, sum(attempt.shuffleWriteBytes() for attempt in attempts)

"""Test that job results are unaffected by crashes, reruns and micro-batch boundaries."""

import shutil
import threading
from collections import Counter

import pytest

from refrain import plans
from refrain.plans.statements import load_statements
from refrain.sinks.batches import BatchTable
from refrain.sources import tables
from refrain.sources.replay import Replay
from tests.comparing import assert_same_table, run_sql
from tests.helpers import build_equal_batch_replay, run_concurrently

STATEMENTS = load_statements()

MULTI_WRITE_JOBS = [
    "aggregate_job",
    "burst_alerts",
    "configured_jobs",
    "dedupe_redeliveries",
    "end_to_end",
    "enrich_latest",
    "expire_documents",
    "fill_missing_counters",
    "first_seen_messages",
    "idle_partition",
    "message_sessions",
    "repair_late_windows",
    "repost_origins",
    "running_message_totals",
    "store_change_feed",
    "suppress_repeats",
    "trending_hashtags",
    "upsert_composite_key",
    "upsert_sink",
    "watch_term_counts",
    "window_history_upsert",
]
RERUNNABLE_JOBS = [
    "append_sink",
    "archive_topic",
    "backfill_documents",
    "checkpoint_resume",
    "collect_job",
    "configured_jobs",
    "declare_table",
    "expire_documents",
    "fill_missing_counters",
    "rekey_store",
    "repair_late_windows",
    "resume_from_offsets",
    "store_change_feed",
    "topic_exactly_once",
]
BATCH_INVARIANT_JOBS = [
    "burst_alerts",
    "configured_jobs",
    "dedupe_redeliveries",
    "end_to_end",
    "first_seen_messages",
    "message_sessions",
    "repost_origins",
    "running_message_totals",
    "sliding_repeat_counts",
    "store_change_feed",
    "suppress_repeats",
    "topic_exactly_once",
    "trending_hashtags",
    "upsert_composite_key",
    "upsert_sink",
    "watch_term_counts",
    "window_history_upsert",
]


def get_selected_jobs(request):
    """Return the job names of the selected tests that use the requesting fixture."""
    return [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


def delete_last_commits(job_dir):
    """Delete each stream's latest commit to simulate a crash between writing and committing a micro-batch."""
    for commits_dir in job_dir.rglob("commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def after_crashes(request, spark, awkward_data, tmp_path_factory):
    """Inject a crash after each table's second successful write, restarting each job until it completes."""
    out_dir = tmp_path_factory.mktemp("crashes")
    write_counts = Counter()
    lock = threading.Lock()
    original_publish = BatchTable.publish

    def publish_and_crash(table, df, name):
        original_publish(table, df, name)
        with lock:
            write_counts[table.folder.path] += 1
            if write_counts[table.folder.path] == 2:
                raise RuntimeError("staged crash")

    def run_with_restarts(session, job):
        for crash_count in range(8):
            try:
                return (
                    crash_count,
                    getattr(plans, job)(
                        session, awkward_data, str(out_dir / job)
                    ).toArrow(),
                )
            except Exception as error:
                if "staged crash" not in str(error):
                    raise
        raise AssertionError(f"{job} never finished")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "publish", publish_and_crash)
        patch.setattr(Replay, "in_order", build_equal_batch_replay)
        patch.setattr(tables, "BACKLOG_BATCH_BYTES", 1)
        return run_concurrently(spark, get_selected_jobs(request), run_with_restarts)


@pytest.fixture(scope="module")
def after_second_run(request, spark, awkward_data, tmp_path_factory):
    """Run each job twice, deleting the latest commits in between so each stream replays its last micro-batch."""
    out_dir = tmp_path_factory.mktemp("reruns")

    def run_twice(session, job):
        getattr(plans, job)(session, awkward_data, str(out_dir / job))
        delete_last_commits(out_dir / job)
        return getattr(plans, job)(session, awkward_data, str(out_dir / job)).toArrow()

    return run_concurrently(spark, get_selected_jobs(request), run_twice)


@pytest.fixture(scope="module")
def after_other_cuts(request, spark, awkward_data):
    """Replay ordered streams in equal-sized batches, even splitting timestamp ties, and others one file per batch."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Replay, "in_order", build_equal_batch_replay)
        patch.setattr(tables, "BACKLOG_BATCH_BYTES", 1)
        return run_concurrently(
            spark,
            get_selected_jobs(request),
            lambda session, job: getattr(plans, job)(session, awkward_data).toArrow(),
        )


@pytest.mark.parametrize("job", MULTI_WRITE_JOBS)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    after_crashes, awkward_data, job
):
    crash_count, result = after_crashes[job].result()
    assert crash_count > 0
    assert_same_table(result, run_sql(awkward_data, STATEMENTS[job]))

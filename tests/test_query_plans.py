"""Test that physical plans use scans, joins and shuffles that scale to large inputs."""

import re

import pytest

from refrain import plans
from refrain.operators.groups import filter_duplicate_keys
from refrain.sinks.catalog import table_name_for
from refrain.sinks.keyed import KeyedTable
from refrain.storage import Folder
from refrain.streaming.consumers import filter_from_offsets


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_child_nodes(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    if node.nodeName().endswith("QueryStage"):
        return [node.plan()]
    return [node.children().apply(index) for index in range(node.children().size())]


def count_scanned_rows(node):
    """Return the number of rows an executed plan read from Parquet."""
    if node.nodeName().startswith("Scan parquet"):
        return node.metrics().apply("numOutputRows").value()
    return sum(map(count_scanned_rows, get_child_nodes(node)))


def get_operators_above_scan(node, scanned_rows):
    """Return the names of operators whose subtree read at least `scanned_rows` rows from Parquet."""
    if count_scanned_rows(node) < scanned_rows:
        return []
    return [
        node.nodeName(),
        *(
            name
            for child in get_child_nodes(node)
            for name in get_operators_above_scan(child, scanned_rows)
        ),
    ]


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        ("clean_text", 0),
        ("assign_event_time", 0),
        ("conform_record", 0),
        ("json_decode", 0),
        ("validate_store", 0),
        ("top_stored_messages", 0),
        ("cleaning_effects", 1),
        ("extract_markup", 1),
        ("merge_partials", 1),
        ("tumbling_window", 1),
        ("link_hosts", 2),
        ("message_lifetimes", 2),
        ("reconcile_store", 3),
    ],
)
def test_jobs_run_in_jvm_within_shuffle_limit(
    spark, small_data, plan_of, job, most_shuffles
):
    plan = plan_of(getattr(plans, job)(spark, small_data))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)
    assert count_shuffles(plan) <= most_shuffles


def test_json_is_parsed_once_despite_filters(spark, small_data, plan_of):
    assert plan_of(plans.reconcile_store(spark, small_data)).count("from_json") == 1


def test_counts_prune_text_column_and_push_down_filter(spark, small_data, plan_of):
    plan = plan_of(plans.enrich_as_of(spark, small_data))
    assert "ReadSchema: struct<tweet_hash:string,event_time:string>" in plan
    assert "IsNotNull(tweet_hash)" in plan


def test_snapshot_enrichment_uses_broadcast_hash_join(spark, small_data, plan_of):
    plan = plan_of(plans.enrich_as_of(spark, small_data))
    assert "BroadcastHashJoin" in plan and not re.search(
        "NestedLoop|SortMergeJoin", plan
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_data, plan_of):
    assert "10, Partial" in plan_of(plans.top_repeated_messages(spark, small_data))


def test_hour_filter_prunes_archive_partitions(spark, small_data, folder, plan_of):
    plans.archive_topic(spark, small_data, folder.path)
    hour_df = spark.read.parquet((folder / "archive").path).filter(
        "event_day = '2024-02-28' AND event_hour = 12"
    )
    assert re.search(r"PartitionFilters: .*event_day.*event_hour", plan_of(hour_df))
    assert {"topic_partition", "topic_offset", "tweet", "event_ts"} <= set(
        hour_df.columns
    )


def test_read_after_small_upsert_does_not_shuffle(spark, folder, plan_of):
    table = KeyedTable(folder, "id bigint", ["id"])
    table.upsert(spark.range(1_000))
    table.upsert(spark.range(5))
    assert count_shuffles(plan_of(table.read())) == 0


def test_catalog_read_does_not_sort_or_shuffle_base_data(spark, folder):
    table = KeyedTable(folder, "id bigint", ["id"])
    table_name = table_name_for(folder, "ids")
    for row_count in (100_000, 5, 7):
        table.upsert(spark.range(row_count))
        table.declare(table_name)
        df = spark.table(table_name)
        assert len(df.toArrow()) == 100_000
        operators = set(
            get_operators_above_scan(
                df._jdf.queryExecution().executedPlan(), scanned_rows=100_000
            )
        )
        assert operators and not operators & {
            "Exchange",
            "BroadcastExchange",
            "Sort",
            "Window",
        }


def test_resuming_near_end_offsets_skips_consumed_data(spark, folder):
    records_df = spark.range(0, 100_000, 1, 10).selectExpr(
        "id div 50000 AS topic_partition", "id % 50000 AS topic_offset"
    )
    records_df.write.parquet((folder / "topic").path)
    offsets_df = spark.createDataFrame(
        [(0, 49_990), (1, 50_000)], "topic_partition bigint, position bigint"
    )
    unread_df = filter_from_offsets(
        spark.read.parquet((folder / "topic").path), offsets_df
    )
    assert len(unread_df.collect()) == 10
    assert count_scanned_rows(unread_df._jdf.queryExecution().executedPlan()) == 10_000


@pytest.mark.parametrize("key", ["id", "timestamp_seconds(id)"])
def test_lookup_skips_non_matching_key_ranges(spark, folder, key):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    stored_df = session.range(0, 100_000, 1, 10).selectExpr(f"{key} AS key")
    table = KeyedTable(Folder(session, folder.path), stored_df.schema, ["key"])
    table.upsert(stored_df)
    matched_df = table.matching(
        session.range(55_000, 55_003)
        .union(session.range(7, 8))
        .selectExpr(f"{key} AS key")
    )
    assert len(matched_df.collect()) == 4
    assert count_scanned_rows(matched_df._jdf.queryExecution().executedPlan()) == 20_000


def test_hot_key_triggers_adaptive_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    duplicates_df = filter_duplicate_keys(
        session.range(0, 40_000, 1, 8).selectExpr(
            "id", "if(id % 4 = 0, id, -1) AS key"
        ),
        "key",
    )
    assert len(duplicates_df.collect()) == 30_000
    assert "skew=true" in plan_of(duplicates_df)

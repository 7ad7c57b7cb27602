import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from refrain import plans, storage
from refrain.endpoint import Endpoint
from refrain.plans.statements import load_statements
from refrain.plans.store import tables as store_tables
from refrain.schemas import DOCUMENT_SCHEMA, TABLE_SCHEMAS
from refrain.sinks.batches import BatchTable, BatchStateTable
from refrain.sinks.catalog import declare_external_table, table_name_for
from refrain.sinks.keyed import KeyedTable
from refrain.sinks.store import open_store
from refrain.sources.replay import Replay
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql, sql_rows
from tests.helpers import build_equal_batch_replay

KEY_VALUE_SCHEMA = "k string, v bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA).coalesce(1)


def test_append_is_idempotent_per_token_and_supports_time_travel(folder, pairs):
    table = BatchTable(folder / "odd, name", KEY_VALUE_SCHEMA)
    table.append(pairs(("a", 1)), "run-1")
    table.append(pairs(("a", 2)), "run-10")
    table.append(pairs(("a", 3)), "run-10")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.read_last()) == [("a", 2)]
    assert collect_sorted_rows(table.read_last(before="run-10")) == [("a", 1)]
    assert collect_sorted_rows(table.read(before="run-1")) == []


def test_failed_write_is_not_visible_to_readers(spark, folder, pairs):
    table = BatchTable(folder, KEY_VALUE_SCHEMA)
    table.append(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(100).selectExpr(
                "'b' AS k", "if(id < 99, id, raise_error('lost')) AS v"
            ),
            "try",
        )
    assert collect_sorted_rows(spark.read.parquet(folder.path).select("k", "v")) == [
        ("a", 1)
    ]
    table.append(pairs(("b", 2)), "try")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_upsert_updates_and_deletes_by_key(folder, pairs):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["k"])
    table.upsert(pairs(("a", 9), ("b", 1), ("c", 1), ("d", 1)))
    table.upsert(
        pairs(("a", 2), ("a", 3), ("b", None), ("c", -1)),
        order=["v"],
        remove=F.col("v") < 0,
    )
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", None), ("d", 1)]
    table.upsert(pairs(("c", 5)), "revive")
    assert collect_sorted_rows(table.matching(pairs(("c", 0), ("x", 0)))) == [("c", 5)]
    assert collect_sorted_rows(
        table.matching(pairs(("a", 0), ("c", 0)), before="revive")
    ) == [("a", 3)]


@pytest.mark.parametrize("rewrite_share", [0, 3, 1_000])
def test_compaction_preserves_rows_last_batch_idempotency_and_catalog_entry(
    spark, folder, pairs, rewrite_share
):
    table = KeyedTable(
        folder,
        KEY_VALUE_SCHEMA,
        ["k"],
        merge_after=2,
        rewrite_share=rewrite_share,
        grace_seconds=0,
    )
    table_name, rng, expected = table_name_for(folder, "pairs"), random.Random(1), {}
    for batch_id in range(8):
        previous_rows, changes = sorted(expected.items()), {
            key: rng.choice([None, batch_id]) for key in rng.sample("abcdef", 3)
        }
        table.upsert(pairs(*changes.items()), f"batch-{batch_id}", remove=F.isnull("v"))
        table.declare(table_name)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    table.upsert(pairs(("a", 99)), "batch-7")

    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table_name))
        == sorted(expected.items())
    )
    assert collect_sorted_rows(table.read(before="batch-7")) == previous_rows
    required_files = (
        table.read().inputFiles() + table.read(before="batch-7").inputFiles()
    )
    assert not any(
        f"{path}/" in file for path in table.superseded() for file in required_files
    )


def test_small_upserts_are_compacted_without_rewriting_large_base(
    spark, folder, tmp_path
):
    table = KeyedTable(
        folder, "id bigint, v bigint", ["id"], merge_after=3, grace_seconds=0
    )
    table.upsert(spark.range(100_000).selectExpr("id", "xxhash64(id) AS v"))
    base_files = set(table.read().inputFiles())
    for row_id in range(14):
        table.upsert(spark.sql(f"SELECT {row_id}L AS id, 0L AS v"))
    assert (
        base_files < set(table.read().inputFiles())
        and len(folder.names("write_batch=")) <= 7
    )
    assert spark.read.parquet(str(tmp_path)).count() <= 100_000 + 2 * 14
    assert tuple(table.read().selectExpr("count(*)", "count_if(v = 0)").first()) == (
        100_000,
        14,
    )


def test_cleanup_only_deletes_batches_written_by_same_instance(spark, folder, pairs):
    BatchStateTable(folder / "carried", KEY_VALUE_SCHEMA).append(
        pairs(("earlier run", 0)), "old"
    )
    KeyedTable(folder / "keyed", KEY_VALUE_SCHEMA, ["k"]).upsert(pairs(("a", 0)), "old")
    state_table = BatchStateTable(folder / "carried", KEY_VALUE_SCHEMA)
    keyed_table = KeyedTable(
        folder / "keyed", KEY_VALUE_SCHEMA, ["k"], merge_after=1, grace_seconds=0
    )
    table_name = table_name_for(folder, "own")
    for batch_id in range(4):
        state_table.append(pairs(("a", batch_id)), f"batch{batch_id}")
        keyed_table.upsert(pairs(("a", batch_id)), f"batch{batch_id}", remove=True)
    keyed_table.declare(table_name)
    assert [batch_name.partition("-")[2] for batch_name in state_table.batches()] == [
        "old",
        "batch2",
        "batch3",
    ]
    assert [path.rpartition("-")[2] for path in keyed_table.superseded()] == ["old"]
    assert collect_sorted_rows(spark.table(table_name)) == []
    with pytest.raises(PermissionError):
        state_table.folder.discard()


def test_upsert_outcomes_do_not_depend_on_superseded_batches(
    spark, awkward_data, folder, monkeypatch
):
    compacting_table_factory = partial(
        KeyedTable, merge_after=1, rewrite_share=0, grace_seconds=0
    )
    monkeypatch.setattr(store_tables, "KeyedTable", compacting_table_factory)
    monkeypatch.setattr(Replay, "in_order", build_equal_batch_replay)
    outcomes = plans.upsert_sink(spark, awkward_data, folder.path).toArrow()
    assert not (folder / "store").names("write_batch=0000000000")
    assert_same_table(outcomes, run_sql(awkward_data, load_statements()["upsert_sink"]))


def test_scratch_runs_leave_catalog_unchanged(spark, empty_data):
    tables_before = spark.newSession().sql("SHOW TABLES").collect()
    for job in (
        plans.result_scan,
        plans.append_sink,
        plans.view_insert,
        plans.declare_table,
        plans.aggregate_job,
    ):
        assert job(spark, empty_data).count() == 0
    assert spark.newSession().sql("SHOW TABLES").collect() == tables_before


def test_append_rejects_missing_columns(folder, pairs):
    with pytest.raises(ValueError, match="lack the columns"):
        BatchTable(folder, KEY_VALUE_SCHEMA).append(pairs(("a", 1)).drop("v"))


def test_catalog_table_reflects_subsequent_upserts(spark, folder, pairs):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["k"])
    table_name = table_name_for(folder, "pairs")
    table.declare(table_name)
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {table_name}")) == []
    table.upsert(pairs(("a", 1), ("b", 1), ("c", 1)))
    table.upsert(pairs(("a", 2), ("c", 0)), remove=F.col("v") == 0)
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {table_name}")) == [
        ("a", 2),
        ("b", 1),
    ]
    table.compact()
    table.declare(table_name, recreate=True)
    assert collect_sorted_rows(spark.newSession().table(table_name)) == [
        ("a", 2),
        ("b", 1),
    ]


def test_key_columns_must_exist_in_schema(folder):
    with pytest.raises(ValueError, match="must name"):
        KeyedTable(folder, KEY_VALUE_SCHEMA, ["other"])


def test_redeclaring_table_is_noop_and_recreating_preserves_rows(spark, folder, pairs):
    table_name = table_name_for(folder, "plain")
    declare_external_table(table_name, KEY_VALUE_SCHEMA, folder / "rows")
    pairs(("a", 1)).write.insertInto(table_name)
    declare_external_table(table_name, "other int", folder / "elsewhere")
    assert collect_sorted_rows(spark.table(table_name)) == [("a", 1)]
    declare_external_table(
        table_name, f"{KEY_VALUE_SCHEMA}, added date", folder / "rows", recreate=True
    )
    assert collect_sorted_rows(spark.table(table_name)) == [("a", 1, None)]


def test_managed_table_is_never_dropped(spark, folder, pairs):
    table_name = table_name_for(folder, "managed")
    pairs(("a", 1)).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        declare_external_table(table_name, KEY_VALUE_SCHEMA, folder, recreate=True)
    assert spark.table(table_name).count() == 1


@pytest.mark.parametrize(
    "ddl", ["x interval day", "x array<binary>", "x map<string,struct<y:variant>>"]
)
def test_unsupported_types_are_rejected(folder, ddl):
    with pytest.raises(TypeError, match="column x"):
        declare_external_table("refused", ddl, folder)


def test_composite_key_upsert_preserves_all_columns_and_quarantines_null_keys(
    spark, awkward_data, folder
):
    plans.upsert_composite_key(spark, awkward_data, folder.path)
    written_df = KeyedTable(
        folder / "records", TABLE_SCHEMAS["typed_records"], ["s", "on_day"]
    ).read()
    assert set(collect_sorted_rows(written_df)) <= set(
        collect_sorted_rows(spark.read.parquet(f"{awkward_data}/typed_records.parquet"))
    )
    quarantined_df = spark.read.parquet((folder / "quarantine").path).select(
        "typed_id", "rejected_as"
    )
    null_key_query = "SELECT typed_id, 'null_key' FROM typed_records WHERE s IS NULL OR on_day IS NULL"
    assert collect_sorted_rows(quarantined_df) == sql_rows(awkward_data, null_key_query)


@pytest.mark.parametrize("job", [plans.upsert_sink, plans.append_sink])
def test_results_with_invalid_counters_are_quarantined(
    spark, awkward_data, folder, job
):
    job(spark, awkward_data, folder.path)
    quarantined_df = spark.read.parquet((folder / "quarantine").path).select("write_id")
    assert collect_sorted_rows(quarantined_df) == sql_rows(
        awkward_data, "SELECT write_id FROM conformed_writes WHERE NOT ok"
    )


def test_rekeying_maps_or_quarantines_every_old_hash(spark, awkward_data, folder):
    new_hashes = {
        row.hash
        for row in plans.rekey_store(spark, awkward_data, folder.path).collect()
    }
    key_mapping_df = spark.read.parquet((folder / "moves").path)
    old_hashes_df = key_mapping_df.select("old_hash").union(
        spark.read.parquet((folder / "quarantine").path).select("hash")
    )
    assert collect_sorted_rows(old_hashes_df) == sql_rows(
        awkward_data, "SELECT hash FROM stored_documents"
    )
    assert {row.hash for row in key_mapping_df.collect()} == new_hashes


def test_expired_documents_are_archived_unchanged_and_partitioned_by_day(
    spark, awkward_data, folder
):
    plans.expire_documents(spark, awkward_data, folder.path)
    stored_df = spark.read.parquet(f"{awkward_data}/stored_documents.parquet")
    archive_df = spark.read.parquet((folder / "archive").path)
    assert (
        set()
        < set(collect_sorted_rows(archive_df.select(*stored_df.columns)))
        < set(collect_sorted_rows(stored_df))
    )
    assert all("/archive_day=" in file for file in archive_df.inputFiles())


def test_rebuild_fails_if_store_exists(spark, empty_data, folder):
    plans.rebuild_store(spark, empty_data, folder.path)
    with pytest.raises(FileExistsError):
        plans.rebuild_store(spark, empty_data, folder.path)


def test_mongodb_replaces_by_key_or_inserts(spark):
    endpoint = Endpoint("mongodb", options={"database": "d"})
    keyed_store = open_store(spark, endpoint, DOCUMENT_SCHEMA, ["hash", "timestamp"])
    assert keyed_store.write_options == {
        "database": "d",
        "operationType": "replace",
        "idFieldList": "hash,timestamp",
    }
    assert (
        open_store(spark, endpoint, DOCUMENT_SCHEMA, []).write_options["operationType"]
        == "insert"
    )


def test_scratch_folders_are_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(storage.Folder.scratch(session, "trial").path).parent == tmp_path


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.Folder.shared(spark)

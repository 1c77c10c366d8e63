from __future__ import annotations

import csv
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, upper

from lastro.operators import keyed
from lastro.schemas import TableSpec
from lastro.session import CHECKPOINT_DIR_KEY, shared_folder
from lastro.sources import tables
from lastro.sources.constraints import ConstraintViolation
from lastro.sources.tables import Table
from lastro.sources.warehouse import Warehouse
from tests.builders import make_df, collect_sorted
from tests.comparison import get_physical_plan

KEYED_SPEC = TableSpec("keyed", "k INT NOT NULL, a STRING, b STRING", ("k",))
LOG_SPEC = TableSpec("log", KEYED_SPEC.ddl)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, KEYED_SPEC.ddl, values)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table(KEYED_SPEC)
    table.replace(rows((1, "x", "p"), (2, "y", "q")))
    return table


def test_upsert_writes_explicit_nulls_and_preserves_omitted_columns(table, rows):
    batch_df = rows((1, "m", "first"), (1, None, "second"), (3, "z", "third"))
    load = table.upsert(batch_df, supplied=["a"], order=["b"])
    expected = [(1, None, "p"), (2, "y", "q"), (3, "z", None)]
    assert collect_sorted(table.read()) == expected
    assert collect_sorted(load.with_actions(), "k", "action") == [
        (1, "updated"),
        (2, "kept"),
        (3, "inserted"),
    ]
    assert collect_sorted(load.counts()) == [("keyed", 2, 1, 1, 3)]
    assert (
        collect_sorted(table.upsert(batch_df.filter("b != 'first'").drop("b")).after())
        == expected
    )


def test_deleted_key_can_be_reinserted(table, rows):
    table.upsert(
        rows((1, "gone"), (3, None), (4, "gone")), delete_where=col("a") == "gone"
    )
    assert collect_sorted(table.read(), "k") == [(2,), (3,)]
    table.upsert(rows((1, "back")))
    assert collect_sorted(table.read(), "k", "a") == [(1, "back"), (2, "y"), (3, None)]


def test_failed_write_leaves_table_readable_and_writable(table, rows):
    before = collect_sorted(table.read())
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read().withColumn("a", raise_error("stopped")))
    assert collect_sorted(table.read()) == before
    assert table.upsert(rows((3, "z"))).after().count() == 3


def test_upsert_enforces_not_null_constraint(table, rows):
    with pytest.raises(ConstraintViolation, match="keyed.k"):
        table.upsert(rows((None, "z")))
    assert table.version == 1


@pytest.mark.parametrize("write", ["replace", "upsert", "append"])
@pytest.mark.parametrize("again", ["same", "other"])
def test_all_write_modes_reject_duplicate_keys(table, rows, write, again):
    before = collect_sorted(table.read())
    with pytest.raises(
        ConstraintViolation, match='keyed would hold this key twice: {"k":7}$'
    ):
        getattr(table, write)(rows((7, "same"), (8, "fine"), (7, again)).repartition(3))
    assert (table.version, collect_sorted(table.read())) == (1, before)


def test_uniqueness_check_uses_null_safe_value_equality(spark, warehouse):
    table = warehouse.table(
        TableSpec("priced", "price DOUBLE, note STRING", ("price", "note"))
    )
    with pytest.raises(ConstraintViolation):
        table.replace(make_df(spark, table.spec.ddl, [(0.0, None), (-0.0, None)]))


def test_append_to_keyed_table_accepts_only_new_keys(table, rows):
    with pytest.raises(ConstraintViolation, match="already has the key {'k': 2}"):
        table.append(rows((3, "new"), (2, "taken")))
    table.upsert(rows((2,)), delete_where=lit(True))
    for _ in range(2):
        table.append(rows((3, "new"), (2, "free")), label="once")
    assert collect_sorted(table.read(), "k", "a") == [(1, "x"), (2, "free"), (3, "new")]


def test_read_snapshot_is_isolated_from_overwrite(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("a", upper("a")))
    assert collect_sorted(snapshot_df, "a") == [("x",), ("y",)]
    assert collect_sorted(table.read(), "a") == [("X",), ("Y",)]


def test_labelled_write_is_idempotent(warehouse, rows):
    log = warehouse.table(LOG_SPEC)
    for label in ("first", "first", "second"):
        log.append(rows((1, label)), label)
    assert collect_sorted(log.read(), "a") == [("first",), ("second",)]


def test_log_table_retains_all_rows_after_compaction_and_expiry(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 2)
    log = warehouse.table(LOG_SPEC)
    for _ in range(3):
        log.append(rows((1, "again")))
    log.compact()
    for path in map(Path, log.versions.superseded()):
        remove = shutil.rmtree if path.is_dir() else Path.unlink
        remove(path)
    assert log.append(rows((1, "again"))).after().count() == 4
    assert len(log.versions.published()) == 2


def test_compaction_merges_small_layers_and_skips_large_layer(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    table.replace(
        table.spark.range(20_000).selectExpr("id AS k", "sha1(string(id)) AS a")
    )
    large_layer = table.versions.in_force()[0]
    for n in range(4):
        batch_df = rows((n, f"v{n}"), (n + 4, "gone"))
        table.upsert(batch_df, delete_where=col("a") == "gone", label=f"batch_{n}")
    table.upsert(rows((0, "replayed")), label="batch_0")
    expected = [(n, f"v{n}") for n in range(4)]
    assert collect_sorted(table.read().filter("k < 8"), "k", "a") == expected
    assert (
        table.versions.in_force()[0] == large_layer
        and len(table.versions.in_force()) == 3
    )

    monkeypatch.setattr(tables, "MERGE_RATIO", 10**6)
    table.upsert(rows((0, "v0")))
    assert collect_sorted(table.read().filter("k < 8"), "k", "a") == expected
    assert table.read().count() == 19_996 and len(table.versions.in_force()) == 1
    assert table.versions.path(large_layer) in table.versions.superseded()


@pytest.mark.parametrize("limit", [1, 1000])
def test_keys_are_broadcast_only_within_size_limit(
    table, rows, configure, monkeypatch, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", limit)
    table.upsert(rows((2, "new"), (3, "new")))
    matched_df = table.read_matching(rows((2,), (2,), (1,), (9,)).select("k"))
    assert collect_sorted(matched_df, "k", "a") == [(1, "x"), (2, "new")]
    assert ("Broadcast" in get_physical_plan(matched_df)) == (limit == 1000)


def test_highest_returns_max_across_layers(warehouse, table, rows):
    assert (warehouse.table(LOG_SPEC).highest("k"), table.highest("k")) == (None, 2)
    for batch_df, expected_max in (
        (rows(), 2),
        (rows((0, "z")), 2),
        (rows((9, "z")), 9),
    ):
        table.upsert(batch_df)
        assert table.highest("k") == expected_max


def test_concurrent_write_conflict_is_detected(table, rows):
    stale_draft = table.versions.draft()
    table.upsert(rows((3, "z")))
    with pytest.raises(RuntimeError, match="Another job"):
        table.versions.publish(stale_draft)


def test_table_path_can_contain_glob_characters(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "books [2024]"), KEYED_SPEC)
    table.upsert(rows((1, "x")))
    assert collect_sorted(table.read(), "k") == [(1,)]


def test_export_overwrites_previous_output_and_preserves_special_characters(
    warehouse, rows
):
    export = warehouse.export("notes")
    export.replace(rows((1, "old"), (2, "old")))
    # Synthetic CSV edge cases.
    edge_cases = [
        ' say "no",\nthen \\" go ',
        "bare\rreturn",
        "two\r\nlines",
        "#",
        "x" * 20_000,
    ]
    assert export.replace(rows(*enumerate(edge_cases))) == len(edge_cases)
    exported_rows = []
    for path in Path(export.path).glob("*.csv"):
        with path.open(newline="") as file:
            exported_rows += [(int(row["k"]), row["a"]) for row in csv.DictReader(file)]
    assert sorted(exported_rows) == list(enumerate(edge_cases))
    assert export.replace(rows()) == 0


def test_default_warehouse_root_is_under_checkpoint_dir(spark):
    assert Warehouse(spark).root.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))

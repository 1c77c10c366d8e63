"""Period and key reads return the same results as a full scan while skipping most files."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lastro import schemas
from lastro.functions.periods import Period
from lastro.jobs.quotes import bootstrap_prices
from lastro.jobs.trades import bootstrap_trades
from lastro.plans import tax, trades
from lastro.schemas import TableSpec
from lastro.sources import skipping
from lastro.sources.inputs import Inputs
from lastro.sources.warehouse import Warehouse
from lastro.streaming.quotes import drop_superseded_quotes
from tests import odd_rows
from tests.builders import make_df, collect_sorted, write_tables
from tests.comparison import get_physical_plan

DDL = "k INT NOT NULL, day DATE, v STRING"


def corrupt_other_partitions(table, keep: str) -> None:
    """Corrupt every data file outside the `keep` year partition so that reading it fails."""
    for layer in table.versions.in_force():
        for path in Path(table.versions.path(layer)).glob("year=*/*.parquet"):
            if path.parent.name != f"year={keep}":
                path.write_bytes(b"?" * path.stat().st_size)


def get_bytes_read(spark) -> int:
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


@pytest.mark.parametrize("key", [("k", "day"), ()], ids=["keyed", "log"])
def test_period_read_prunes_partitions_in_every_layer(spark, warehouse, configure, key):
    configure("spark.sql.maxMetadataStringLength", 1000)
    table = warehouse.table(TableSpec("dated", DDL, key, "day"))
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
        None,
    ]
    for k in range(3):
        table.append(make_df(spark, DDL, [(k, day) for day in days]))
    corrupt_other_partitions(table, keep="2024")

    year_df = table.read(period=Period.year(2024))
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", get_physical_plan(year_df))
    assert len(filters) >= 3 and all("2024" in predicate for predicate in filters)
    assert collect_sorted(year_df, "k", "day") == [
        (k, day) for k in range(3) for day in days[1:3]
    ]
    assert table.read(period=Period(date(2024, 1, 2), date(2024, 12, 30))).isEmpty()


def test_upsert_moves_row_between_year_partitions(spark, warehouse):
    table = warehouse.table(TableSpec("dated", DDL, ("k",), "day"))
    old_date = date(2023, 5, 5)
    new_date = date(2024, 5, 5)
    table.replace(make_df(spark, DDL, [(k, old_date) for k in range(5)]))
    table.upsert(make_df(spark, DDL, [(1, new_date), (2, None), (3, new_date)]))
    table.upsert(
        make_df(spark, DDL, [(3, old_date), (4, None)]), delete_where=col("k") == 4
    )
    assert collect_sorted(table.read(period=Period.year(2023)), "k") == [(0,), (3,)]
    assert collect_sorted(table.read(period=Period.year(2024)), "k") == [(1,)]
    assert collect_sorted(table.read(2, Period.through(new_date)), "k") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]


def test_period_read_includes_unpartitioned_layers(spark, warehouse):
    warehouse.table(TableSpec("dated", DDL, ("k",))).upsert(
        make_df(spark, DDL, [(1, date.max)])
    )
    table = warehouse.table(TableSpec("dated", DDL, ("k",), "day"))
    assert collect_sorted(table.read(period=Period.year(9999)), "k") == [(1,)]


def test_reports_on_warehouse_tables_prune_year_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path, odd_rows.generate_tables(seed=1))
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)
    expected = collect_sorted(trades.sql_trade_lookup(spark, data_dir))
    bootstrap_trades(inputs.stock_trades, warehouse)
    bootstrap_prices(inputs.quotations, warehouse)
    holdings_plan = get_physical_plan(tax.tax_holdings_report(spark, data_dir))
    assert re.search(r"PartitionFilters: \[[^\]]*<= 2024", holdings_plan)
    for table in warehouse.written_tables():
        corrupt_other_partitions(table, keep="2024")
    assert collect_sorted(trades.sql_trade_lookup(spark, data_dir)) == expected != []


@pytest.mark.parametrize(
    "limits", [(32, 100), (1, 100), (1, 1)], ids=["ranges", "list", "bounds"]
)
def test_lookup_finds_keys_with_every_filter_strategy(
    spark, warehouse, monkeypatch, limits
):
    monkeypatch.setattr(skipping, "MAX_RANGES", limits[0])
    monkeypatch.setattr(skipping, "MAX_LISTED", limits[1])
    ddl = "name STRING NOT NULL, n BIGINT NOT NULL, day DATE, v INT"
    table = warehouse.table(TableSpec("awkward", ddl, ("name", "n", "day"), "day"))
    # Synthetic edge cases, including invalid UTF-8.
    names = [b"", b"it's", b"a\\'%s", b"\x00", "é😀".encode(), b"\xff\xfe", b"${x}"]
    days = (date.min, date(2024, 1, 1), None)
    keys = [
        (name, n, day)
        for name in names
        for n in (-(2**63), 0, 2**63 - 1)
        for day in days
    ]
    indexed_keys = [(v, *key) for v, key in enumerate(keys)]
    raw_df = make_df(spark, "v INT, name BINARY, n BIGINT, day DATE", indexed_keys)
    df = raw_df.withColumn("name", col("name").cast("string"))
    table.replace(df.withColumn("v", lit(-1)))
    table.upsert(df)

    matched_df = table.read_matching(df.filter("v % 4 = 0").drop("v"))
    assert collect_sorted(matched_df, "v") == [(v,) for v in range(0, len(keys), 4)]
    assert table.read_matching(df.filter("v = 50").select("name")).count() == 9
    assert table.read_matching(df.filter("v = 0").select("n")).count() == 21
    assert table.read_matching(make_df(spark, "name STRING", [(None,)])).isEmpty()


def test_late_payload_check_reads_only_matching_year_partitions(spark, warehouse):
    def make_quotes_df(payload_id: int, *days: date):
        ddl = "payload_id LONG, quote_date DATE, asset STRING, currency STRING, quote_value DOUBLE"
        return make_df(
            spark, ddl, [(payload_id, day, "USD", "BRL", 5.0) for day in days]
        )

    stale_date, superseded_date, missing_date = (
        date(2024, 3, day) for day in (1, 2, 3)
    )
    prices = warehouse.table(schemas.PRICES)
    prices.replace(make_quotes_df(10, date(2023, 3, 1), stale_date, superseded_date))
    prices.upsert(make_quotes_df(20, superseded_date, date(2025, 3, 1)))
    corrupt_other_partitions(prices, keep="2024")

    updates_df = drop_superseded_quotes(
        make_quotes_df(15, stale_date, superseded_date, missing_date), prices
    )
    assert collect_sorted(updates_df, "quote_date") == [(stale_date,), (missing_date,)]
    assert drop_superseded_quotes(make_quotes_df(15), prices).isEmpty()


def test_persistent_layer_files_have_disjoint_key_ranges(sample, warehouse, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    bootstrap_trades(sample.stock_trades, warehouse)
    versions = warehouse.table(schemas.TRADES).versions
    files = sorted(
        Path(versions.path(versions.in_force()[0])).glob("year=2024/*.parquet")
    )
    arrow_tables = (
        pq.read_table(path, columns=list(schemas.TRADE_KEY[:3])) for path in files
    )
    keys = [tuple(row.values()) for table in arrow_tables for row in table.to_pylist()]
    assert len(files) > 1 and keys == sorted(keys)


def test_lookup_reads_similar_bytes_from_10x_larger_table(spark, tmp_path, configure):
    # Vectored reads bypass the Hadoop FileSystem statistics.
    configure("parquet.hadoop.vectored.io.enabled", False)
    key_exprs = ("id DIV 50 AS user_id", "string(1000000000 + id) AS event_id")
    amount_exprs = (
        f"rand({n}) AS {name}" for n, name in enumerate(schemas.SWAP_COLUMNS[3:6])
    )
    swap_exprs = (
        *key_exprs,
        *amount_exprs,
        "DATE'2024-01-01' AS swap_date",
        "'BTC' AS received_currency",
    )

    def measure_lookup(n_rows: int) -> tuple[int, int]:
        table = Warehouse(spark, f"{tmp_path}/{n_rows}").table(schemas.SWAPS)
        table.replace(spark.range(n_rows).selectExpr(*swap_exprs))
        baseline = get_bytes_read(spark)
        sparse_keys_df = spark.range(77, n_rows, n_rows // 5).selectExpr(*key_exprs)
        assert len(table.read_matching(sparse_keys_df).collect()) == 5
        return get_bytes_read(spark) - baseline, table.versions.size(
            table.versions.in_force()[0]
        )

    (small_scan_bytes, _), (large_scan_bytes, table_bytes) = measure_lookup(
        100_000
    ), measure_lookup(1_000_000)
    assert (
        100_000 < large_scan_bytes < 1.5 * small_scan_bytes
        and large_scan_bytes < table_bytes / 10
    )

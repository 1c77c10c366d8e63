"""Test dashboard refresh and trade history consolidation against hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import raise_error
from lastro.jobs import summaries
from lastro.plans import trades
from lastro.sources.layouts import LEGACY_SHEET
from tests.books import make_trade
from tests.builders import collect_sorted


def test_bundle_replace_is_atomic_for_readers(spark, warehouse):
    bundle = warehouse.bundle("reports")
    old_df = spark.range(1)
    new_df = spark.range(1, 2)
    bundle.replace({"a": old_df, "b": old_df}, "first")
    with pytest.raises(Exception, match="stopped"):
        bundle.replace(
            {"a": new_df, "b": new_df.filter(raise_error("stopped").isNull())}
        )
    snapshot = bundle.read()
    bundle.replace({"a": new_df, "b": new_df})
    for tables, expected_id in (
        (snapshot, 0),
        (bundle.read("first"), 0),
        (bundle.read(), 1),
    ):
        assert [collect_sorted(tables[name]) for name in "ab"] == [[(expected_id,)]] * 2


def test_consolidation_deduplicates_histories_and_restates_stored_trades(
    books, warehouse
):
    books.fill(
        trades=[make_trade("2024-03-01", "AAA", 10, 8, fee=0)],
        trade_sheet=[
            ("1/3/2024", "AAA", "10.0", "8,00", "7"),
            *(("1/3/2024", "AAA", "-5", "9", fee) for fee in ("1", "2")),
        ],
        uploads=[
            (
                "legacy_trades",
                "1/3/2024,AAA,-5,9,3",
                '1/3/2024,AAA,5,"2,0",0',
                "x,AAA,1,1,1",
            ),
            (
                "legacy_sheet",
                ",".join(LEGACY_SHEET.required),
                "1/1/2024,AAA,10,R$ 4,R$ -",
            ),
            ("legacy_sheet", "Data,Papel", "1/1/2024,AAA"),
        ],
    )
    columns = (
        "trade_date quantity taxes origin dropped_copies avg_price current_quantity"
    )
    assert books.run(
        trades.trade_history_consolidation, columns, output_dir=warehouse.root
    ) == [
        ("2024-01-01", 10, 0, "legacy_sheet", 0, 4, 10),
        ("2024-03-01", -5, 2, "sheet", 2, 6, 15),
        ("2024-03-01", 5, 0, "legacy_csv", 0, 5, 20),
        ("2024-03-01", 10, 0, "stored", 1, 6, 20),
    ]
    summary_df = summaries.get_position_summary(warehouse).table.read()
    assert collect_sorted(
        summary_df, "avg_price", "current_quantity", "highest_seq"
    ) == [(5, 20, 4)]
    for name in ("legacy_trades_rows", "legacy_sheet_files"):
        assert warehouse.quarantine(name).read().count() == 1

"""Tests for ledger audits and non-ledger swap sources, using hand-calculated expected values."""

from __future__ import annotations

from lastro import schemas
from lastro.jobs.ledger import load_ledger
from lastro.operators.exchanges.entries import (
    AIRDROP,
    BUY,
    CONVERT,
    DEPOSIT,
    SPEND,
    STAKING_REWARD,
    WITHDRAW,
)
from lastro.plans import ledger, swaps
from lastro.schemas import EVENT_KEY
from lastro.sources.inputs import Inputs
from tests.books import make_swap
from tests.builders import LOAD_TIME, event_id

SWAP_HEADER = (
    "date,received_amount,paid_taxes_amount,paid_amount,"
    "received_currency,paid_taxes_currency,paid_currency,exchange_name"
)
CORRECTION_HEADER = f"id,{SWAP_HEADER}".replace(",", ";")
WITHDRAWAL_HEADER = "Date(UTC+0);Coin;Amount;Fee;Address"


def test_reconciliation_reports_amounts_missing_from_tables(books):
    books.fill(
        legs=[
            *[(0, BUY, "BTC", 0.3), (0, SPEND, "BRL", -70), (1, WITHDRAW, "BTC", -0.1)],
            *[(2, STAKING_REWARD, "SOL", 8), (2, STAKING_REWARD, "SOL", 3)],
            *[
                (3, DEPOSIT, "BRL", 100),
                (4, CONVERT, "BRL", -5),
                (5, BUY, "ETH", "junk"),
            ],
        ]
    )
    assert books.run(ledger.ledger_reconciliation) == [
        (1, "BRL", 25, 30, 0, -5),
        (1, "BTC", 0.2, 0.3, -0.1, 0),
        (1, "SOL", 11, 3, 0, 8),
    ]


def test_withdrawals_match_nearest_export_row_within_ten_minutes(books):
    exported = [
        "09:59:00;BTC;0.1;0.2",
        "10:01:00;BTC;5;0",
        "10:10:00;ETH;1;1",
        "10:10:01;SOL;1;0",
    ]
    books.fill(
        legs=[(0, WITHDRAW, coin, -0.3) for coin in ("BTC", "BTC", "ETH", "SOL")],
        uploads=[
            (
                "withdrawals",
                WITHDRAWAL_HEADER,
                *(f"24-01-05 {row};x" for row in exported),
            )
        ],
    )
    assert books.run(ledger.withdrawal_reconciliation) == [
        (1, 1, "24-01-05 09:59:00", "BTC", 0.3, 0.1 + 0.2, "matched"),
        (1, 2, "24-01-05 09:59:00", "BTC", 0.3, 0.1 + 0.2, "matched"),
        (1, 3, "24-01-05 10:10:00", "ETH", 0.3, 2, "amount_differs"),
        (1, 4, None, "SOL", 0.3, None, "not_in_export"),
        (1, None, "24-01-05 10:01:00", "BTC", None, 5, "not_in_ledger"),
        (1, None, "24-01-05 10:10:01", "SOL", None, 1, "not_in_ledger"),
    ]


def test_coverage_audit_classifies_events_across_files(books):
    books.fill(
        legs=[
            *[(0, BUY, "BTC", 1), (0, "Cashback", "BTC", 1), (1, "Cashback", "BTC", 1)],
            *[(2, CONVERT, "BTC", 1), (3, BUY, "", 1)],
        ],
        entries=[
            (
                8,
                1,
                event_id(0),
                "Spot",
                SPEND,
                "BRL",
                "-1",
                None,
                "later.csv",
                LOAD_TIME,
            ),
            (9, 1, "never", "Spot", SPEND, "BRL", "-1", None, "Later.csv", LOAD_TIME),
        ],
    )
    assert books.run(ledger.ledger_coverage_audit) == [
        (1, "Later.csv", 1, 1, 0, 0, 0, 0),
        (1, "export.csv", 5, 1, 1, 2, 1, 3),
        (1, "later.csv", 1, 0, 1, 0, 0, 1),
    ]


def test_custom_upsert_keys_preserve_rows_with_same_timestamp(books, warehouse):
    withdrawals = [f"24-01-05 10:00:00;{coin};1;0;x" for coin in ("BTC", "ETH")]
    books.fill(
        legs=[
            *[(0, BUY, "BTC", 1), (0, SPEND, "BRL", -1), (0, AIRDROP, "XYZ", 1)],
            *[(0, STAKING_REWARD, "SOL", 1), (0, STAKING_REWARD, "ETH", 1)],
            *[(0, DEPOSIT, "BRL", 5)] * 2,
        ],
        uploads=[("withdrawals", WITHDRAWAL_HEADER, *withdrawals)],
    )
    custom_keys = {
        schemas.SWAPS: (*EVENT_KEY, "received_currency"),
        schemas.EARNINGS: (*EVENT_KEY, "currency"),
        schemas.BRL_DEPOSITS: ("line_id",),
        schemas.WITHDRAWS: (*EVENT_KEY, "currency_amount"),
    }
    inputs = Inputs(books.spark, str(books.folder))
    source_dfs = (inputs.ledger_entries, inputs.export_files, inputs.inspected_keys)
    for keys in (custom_keys, None):
        results = load_ledger(*source_dfs, warehouse, keys=keys)
        assert [result.after().count() for result in results] == [2] * 4


def test_fills_are_aggregated_per_order(books):
    timestamp = "2024-01-05T23:00:00-03:00"
    books.fill(
        fills=[
            *[(timestamp, "DOGEBRL", "Buy", "10", "0.5", "4")] * 2,
            (timestamp, "DOGEBRL", "Buy", "1", None, ""),
            (timestamp, "DOGEBRL", "Buy", "1,5", "0", "1"),
            (timestamp, "DOGEBRL", "buy", "99", "0", "1"),
            (timestamp, "LINKBRL", "Sell", "-2", "1", "30"),
            (timestamp, "BTCBRL", "Sell", "-1", "1", "5"),
            (timestamp, "dog", "Buy", "1", "0", "1"),
        ]
    )
    assert [row[2:] for row in books.run(swaps.fill_report_swaps)] == [
        ("2024-01-05", 1, 0, 1, "dog", "dog", "", "coinext"),
        ("2024-01-05", 3, 2, 35, "BRL", "BRL", "DOGE", "coinext"),
        ("2024-01-05", 21, 1, 8, "DOGE", "DOGE", "BRL", "coinext"),
    ]


def test_postings_allow_nulls_and_reject_malformed_values(books):
    rows = ["5,2024-01-05T23:30:00-03:00"] * 2
    rows += ["five,2024-01-05", "1,2024-02-30", ",2024-01-06", "7"]
    files = [["CR,PostingDatetime", *rows], ["CR", "1"]]
    books.fill(uploads=[("deposit_postings", *lines) for lines in files])
    assert books.run(swaps.posting_deposits) == [
        (1, 1, 1, "2024-01-05", 5, "coinext"),
        (1, 2, 1, "2024-01-05", 5, "coinext"),
        (1, 5, 1, "2024-01-06", None, "coinext"),
        (1, 6, 1, None, 7, "coinext"),
    ]


def test_reports_all_constraint_violations_in_corrections(books):
    first = ["a;;1,5;0;1;BTC", "b;2024-01-05;x;;1;BTC", ";5/1/2024;1;0;1.000,5"]
    second = ["b;5/1/2024;1;0;1;BTC", "A;;1;0;1;BTC", ";;1;0;1;BTC"]
    books.fill(
        uploads=[
            ("corrected_swaps", CORRECTION_HEADER, *rows) for rows in (first, second)
        ]
    )
    assert books.run(
        swaps.swap_constraint_violations, "file_id row_no column_name violation"
    ) == [
        (1, 2, "date", "bad_type"),
        (1, 2, "id", "duplicate_key"),
        (1, 2, "paid_taxes_amount", "not_null"),
        (1, 2, "received_amount", "bad_type"),
        (1, 3, "id", "not_null"),
        (1, 3, "paid_amount", "bad_type"),
        (1, 3, "received_currency", "not_null"),
        (2, 1, "id", "duplicate_key"),
        (2, 3, "id", "not_null"),
    ]


def test_manual_swaps_do_not_overwrite_existing_rows(books, warehouse):
    rows = [
        f"2024-01-0{day},{amount},0,1,BTC,,,shop"
        for day, amount in zip("11222", "12x45")
    ]
    books.fill(
        swaps=[make_swap(None, (1, "BRL"), (9, "BTC"), event="shop_2024-01-01")],
        uploads=[("hand_swaps", SWAP_HEADER, *rows)],
    )
    outcomes = books.run(
        swaps.hand_swap_insert, "row_no outcome", output_dir=warehouse.root
    )
    assert outcomes == [
        (1, "key_exists"),
        (2, "key_exists"),
        (4, "inserted"),
        (5, "repeated"),
    ]
    stored_rows = warehouse.table(schemas.SWAPS).read().collect()
    assert sorted(row.received_amount for row in stored_rows) == [4, 9]


def test_consolidation_applies_source_priority_and_upserts_late_fills(books, warehouse):
    def make_fill(timestamp, amount, instrument="BTCBRL"):
        return timestamp, instrument, "Buy", str(amount), "0", "100"

    def run_consolidation():
        columns = "event_id received_amount origin"
        return books.run(swaps.all_exchange_swaps, columns, output_dir=warehouse.root)

    sources = {
        "legs": [(second, AIRDROP, "BTC", 2) for second in range(2)],
        "swaps": [
            make_swap(None, (1, "BRL"), (3, "BTC"), event=event_id(n)) for n in range(3)
        ],
    }
    fills = [make_fill(event_id(n), 4) for n in range(5)] + [
        make_fill(event_id(4), 4, "ETHBRL")
    ]
    uploads = [
        ("corrected_swaps", CORRECTION_HEADER, f"{event_id(0)};;1;0;1;BTC"),
        ("hand_swaps", SWAP_HEADER, "2024-01-01,5,0,1,BTC,,,shop"),
    ]
    expected = [
        (event_id(0), 1, "correction"),
        (event_id(1), 2, "ledger"),
        (event_id(2), 3, "stored"),
        (event_id(3), 4, "fills"),
        ("shop_2024-01-01", 5, "hand"),
    ]
    books.fill(fills=fills, uploads=uploads, **sources)
    assert run_consolidation() == expected
    books.fill(fills=[*fills, make_fill(event_id(3), 2)], **sources)
    assert run_consolidation() == [
        *expected[:3],
        (event_id(3), 6, "fills"),
        expected[4],
    ]

"""Tests for reading uploads, payloads and files. All malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import substring

from lastro import schemas
from lastro.functions.parsing import day_first_date
from lastro.jobs.imports import import_files
from lastro.operators.ordered import MAX_GROUP_ROWS_SETTING
from lastro.plans import ledger, quotes, trades
from lastro.sources import layouts, payloads
from lastro.sources.inputs import Inputs, conform_to_schema
from lastro.sources.uploads import pack_uploads, find_rejected_uploads, parse_uploads
from lastro.sources.warehouse import Warehouse
from tests.builders import LOAD_TIME, make_df, collect_sorted, uploads, write_tables
from tests.comparison import get_physical_plan


def test_each_upload_is_parsed_with_its_own_header(spark):
    long_field = 'say ""x"", ' * 3000
    uploads_df = uploads(
        spark,
        "deposit_postings",
        "\ufeffPostingDatetime,CR\r\na,1\r\n\r\nb\r\n,3,surplus",
        f'Extra,"CR",CR,PostingDatetime\nx,"1,5",2,"{long_field}"\nx,"",2, c \n',
        "PostingDatetime,cr\na,1",
        "",
        None,
    )
    assert collect_sorted(
        parse_uploads(uploads_df, layouts.DEPOSIT_POSTINGS).drop("user_id")
    ) == [
        (1, 1, "a", "1"),
        (1, 2, "b", None),
        (1, 3, None, "3"),
        (2, 1, 'say "x", ' * 3000, "1,5"),
        (2, 2, " c ", None),
    ]
    rejected_df = find_rejected_uploads(uploads_df, layouts.DEPOSIT_POSTINGS)
    assert collect_sorted(rejected_df, "file_id", "missing_headers") == [
        (3, ["CR"]),
        (4, ["PostingDatetime", "CR"]),
        (5, ["PostingDatetime", "CR"]),
    ]


def test_pack_and_parse_uploads_round_trip(spark, configure, monkeypatch):
    configure(MAX_GROUP_ROWS_SETTING, 10)
    monkeypatch.setattr("lastro.sources.uploads.MAX_ROWS_PER_FILE", 8)
    rows = [(n % 2, f"{n:02d}", [None, ' a,"b" ', "1"][n % 3]) for n in range(40)]
    df = make_df(spark, "user_id BIGINT, time_text STRING, credit_text STRING", rows)
    uploads_df = pack_uploads(
        df, layouts.DEPOSIT_POSTINGS, "time_text", substring("time_text", 1, 1)
    )
    assert uploads_df.count() == 6
    assert collect_sorted(
        parse_uploads(uploads_df, layouts.DEPOSIT_POSTINGS), *df.columns
    ) == collect_sorted(df)


def make_payloads_df(spark, provider, *bodies):
    rows = [(n, provider, "X", LOAD_TIME, body) for n, body in enumerate(bodies)]
    return make_df(spark, schemas.QUOTE_PAYLOADS.ddl, rows)


def test_element_numbering_includes_skipped_elements(spark):
    body = """[null, {"bid": "4.91", "timestamp": "1704067200"}, {"BID": 1, "timestamp": 0},
               "{\\"bid\\": 1, \\"timestamp\\": 0}", {"bid": 5e0, "timestamp": 86399}]"""
    quotes_df = payloads.readable_quotes(make_payloads_df(spark, "awesome", body))
    assert collect_sorted(quotes_df, "element_no", "quote_date", "quote_value") == [
        (2, date(2024, 1, 1), 4.91),
        (5, date(1970, 1, 1), 5.0),
    ]


def test_only_complete_well_formed_json_arrays_are_parsed(spark):
    valid = '[[1704067200000, "10", "12", "9", "11.5"]]'
    malformed = [
        valid[:-1],
        f"{valid} x",
        valid * 2,
        f"{valid},1",
        valid.replace('"', "'"),
        "[" * 5000,
    ]
    df = make_payloads_df(spark, "binance", f"\n{valid} ", *malformed)
    assert collect_sorted(
        payloads.readable_quotes(df), "payload_id", "quote_value"
    ) == [(0, 11.5)]
    assert collect_sorted(payloads.find_invalid_payloads(df), "reason") == [
        ("not_an_array",)
    ] * len(malformed)


def test_payload_cannot_spoof_end_sentinel(spark):
    valid = '[{"bid": 1, "timestamp": 0}]'
    bodies = [
        f'{valid},"end"] junk',
        f'{valid},["{"0" * 64}"]] junk',
        '[{"a": 1, "a": 2}] junk',
    ]
    df = make_payloads_df(
        spark, "awesome", *bodies, '[{"a": 1, "a": NaN}]', '{"a": 1, "a": 2}'
    )
    assert collect_sorted(payloads.readable_quotes(df)) == []
    assert (
        collect_sorted(payloads.find_invalid_payloads(df), "reason")
        == [("not_an_array",)] * 5
    )


@pytest.mark.parametrize("session_allows_them", [False, True])
def test_duplicate_json_keys_do_not_drop_quotes(spark, configure, session_allows_them):
    configure("spark.sql.variant.allowDuplicateKeys", session_allows_them)
    objects = """[{"bid": 1, "timestamp": 0, "x": 1, "x": 2}, null, {"bid": "2", "timestamp": 0},
        "{\\"bid\\": 9, \\"timestamp\\": 0}", {"bid": 9, "timestamp": 0, "bid": 3.5},
        {"bid": 9, "timestamp": 0, "bid": null}, [7], 7]"""
    arrays = '[[0, 1, 2, {"x": 1, "x": 2}, 4.25], "[0, 1, 2, 3, 9]", [0, 1, 2, 3, "5"]]'
    df = make_payloads_df(spark, "awesome", objects).union(
        make_payloads_df(spark, "binance", arrays)
    )
    quotes_df, invalid_df = payloads.check_payloads(df)
    for result_df in (quotes_df, payloads.readable_quotes(df)):
        expected = [(1, 1), (2, 3), (3.5, 5), (4.25, 1), (5, 3)]
        assert collect_sorted(result_df, "quote_value", "element_no") == expected
    assert collect_sorted(invalid_df, "elements", "readable_quotes") == [(3, 2), (8, 3)]


def test_parses_quotes_from_custom_provider(spark):
    provider = payloads.Provider("bank", "$.data", day_first_date, "$.valor")
    df = make_payloads_df(spark, "bank", '[{"data": "02/01/2024", "valor": "0.04"}]')
    quotes_df = payloads.readable_quotes(df, [*payloads.PROVIDERS, provider])
    assert collect_sorted(quotes_df, "quote_date", "quote_value") == [
        (date(2024, 1, 2), 0.04)
    ]


def test_sheet_missing_required_column_is_rejected(odd):
    with pytest.raises(ValueError, match="price_text"):
        conform_to_schema(odd.trade_sheet.drop("price_text"), schemas.TRADE_SHEET)


def test_sql_parameters_are_bound_as_literals_and_pushed_down(
    spark, odd_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    assert trades.sql_trade_lookup(spark, odd_dir, ticker="x' OR '1' = '1").isEmpty()
    sales_df = trades.sql_trade_lookup(spark, odd_dir, ticker="BBB4")
    assert set(collect_sorted(sales_df, "ticker")) == {("BBB4",)}
    assert "EqualTo(ticker,BBB4)" in get_physical_plan(sales_df)


def test_files_are_imported_in_path_order_regardless_of_size(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    header = "\ufeffUser_ID,UTC_Time,Account,Operation,Coin,Change\r\n"
    deposits = "".join(
        f"7,2024-01-05 10:00:00,Spot,Deposit,BRL,{n}\r\n" for n in range(300)
    )
    files = {
        "ledger_entries/user_id=7/a 1+.csv": header + deposits,
        "ledger_entries/user_id=7/b.csv": "Change,Coin,Operation,Account,UTC_Time,User_ID,Remark\n"
        '300,BRL,Deposit,Spot,2024-01-05 10:00:00,7,"a,b"\n',
        "ledger_entries/user_id=7/c.csv": "Change,Coin\n1,BRL\n",
        "export_files/kind=withdrawals/user_id=7/w.csv": "Date(UTC+0);Coin;Amount;Fee;Address\n"
        "24-01-05 10:00:00;BTC;1;0.5;home\n",
        "quote_payloads/provider=yfinance/symbol=%5EBVSP/1.json": (
            '[{"Date": "2024-01-05", "Close": 2, "Close": 3}]'
        ),
        "quote_series/series.csv": ",".join(schemas.QUOTE_SERIES.columns)
        + "\n1,yfinance,^BVSP,IBOV,BRL,,0\n",
    }
    for name, text in files.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_bytes(text.encode())
    (tmp_path / "files/fill_reports/user_id=7").mkdir(parents=True)
    existing_tables = {
        schemas.LEDGER_ENTRIES: [],
        schemas.INSPECTED_KEYS: [(7, "kept")],
    }
    inputs = Inputs(spark, write_tables(tmp_path / "data", existing_tables))
    import_files(str(tmp_path / "files"), inputs)

    assert collect_sorted(
        inputs.ledger_entries, "line_id", "coin_change", "export_file", "remark"
    ) == [
        *((n + 1, str(n), "a 1+.csv", None) for n in range(300)),
        (301, "300", "b.csv", "a,b"),
    ]
    assert inputs.fill_reports.isEmpty() and inputs.inspected_keys.count() == 1
    rejected = (
        Warehouse(spark, inputs.folder)
        .quarantine("ledger_entries_files")
        .read()
        .collect()
    )
    assert [row.file_path[-5:] for row in rejected] == ["c.csv"]
    assert collect_sorted(
        ledger.withdrawal_load(spark, inputs.folder), "user_id", "tax"
    ) == [(7, 0.5)]
    prices_df = quotes.incremental_quote_load(spark, inputs.folder)
    assert collect_sorted(prices_df, "asset", "quote_value", "action") == [
        ("IBOV", 3, "inserted")
    ]

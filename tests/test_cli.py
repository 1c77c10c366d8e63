from __future__ import annotations

import shutil

import pytest

from lastro import cli, schemas
from tests.builders import collect_sorted


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize(
    "arguments", [["--help"], ["quote_forecast_backtest", "--help"]]
)
def test_help_shows_plan_name(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(arguments)
    assert "quote_forecast_backtest" in capsys.readouterr().out


def test_plan_accepts_typed_options_and_saves_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["latest_quotes", odd_dir, "--as-of", "2024-01-01", "--save-to", output_path]
    )
    assert (
        str(max(collect_sorted(spark.read.parquet(output_path), "quote_date"))[0])
        == "2024-01-01"
    )


def test_sql_binds_named_parameters(odd_dir, capsys):
    cli.main(
        [
            "sql",
            odd_dir,
            "SELECT DISTINCT ticker FROM stock_trades WHERE ticker = :t",
            "t=BBB4",
        ]
    )
    assert "BBB4" in capsys.readouterr().out


def test_sql_filters_by_year(spark, odd_dir, tmp_path):
    query = "SELECT DISTINCT year(trade_date) AS y FROM stock_trades"
    cli.main(
        ["sql", odd_dir, query, "--year", "2024", "--save-to", f"{tmp_path}/years"]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/years")) == [(2024,)]


def test_stream_ingests_quote_payloads(odd, tmp_path, warehouse):
    (tmp_path / "quote_payloads").mkdir()
    shutil.copy(odd.path(schemas.QUOTE_PAYLOADS), tmp_path / "quote_payloads")
    dir_args = ["--landing-dir", str(tmp_path), "--output-dir", warehouse.root]
    cli.main(["stream", odd.folder, "quotes", *dir_args])
    assert warehouse.table(schemas.PRICES).read().count() > odd.quotations.count()

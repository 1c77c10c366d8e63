"""Tests for text parsing and formatting. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from lastro.functions import money, parsing
from tests.builders import make_df


def invalid_cases(*texts):
    return dict.fromkeys([*texts, "", None])


CASES = {
    parsing.number: {
        "-0.5": -0.5,
        "12.": 12.0,
        "+.5": 0.5,
        " 1.2E-07  ": 1.2e-07,
        **invalid_cases(
            "1,5",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            "1\n",
            "\t1",
            "١",
            ".",
            "1 2",
        ),
    },
    parsing.whole_number: {"-12": -12, "1e3": 1000, **invalid_cases("1.5", "1e30")},
    parsing.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        **invalid_cases(
            "2023-02-29",
            "2024-1-5",
            "2024",
            "2024-01-05 ",
            "2024-01-05T10",
            "0000-01-01",
        ),
    },
    parsing.leading_iso_date: {
        "2024-03-01T22:00:00-03:00": date(2024, 3, 1),
        **invalid_cases("24-03"),
    },
    parsing.day_first_date: {
        "5/1/2024": date(2024, 1, 5),
        "05/01/2024": date(2024, 1, 5),
        **invalid_cases(
            "31/4/2024", "5/1/24", "1/13/2024", "0/1/2024", "5/1/2024\n", "2024-01-05"
        ),
    },
    parsing.day_of_time: {
        "2024-01-05 23:59:59": date(2024, 1, 5),
        "2018-11-04 00:30:00": date(2018, 11, 4),
        **invalid_cases(
            "2024-01-05 24:00:00", "2024-01-05 10:00:60", "2024-02-30 10:00:00"
        ),
    },
    parsing.with_century: {
        "68-12-31": "2068-12-31",
        "69-01-01": "1969-01-01",
        None: None,
    },
    parsing.epoch_seconds: {"1970-01-02 00:00:01": 86_401, "1969-12-31 23:59:59": -1},
    parsing.day_of_epoch: {
        "1704067200": date(2024, 1, 1),
        "1704067199": date(2023, 12, 31),
        "-1": date(1969, 12, 31),
        "253402300799": date.max,
        **invalid_cases("253402300800", "1704067200.5", "1e30"),
    },
    money.mixed_money: {
        "R$ 1.234,56": 1234.56,
        "R$ 1,234.56": 1234.56,
        "12,5": 12.5,
        "12.5": 12.5,
        "1.234": 1.234,
        "1,234": 1.234,
        "-R$ 5,00": -5.0,
        "(100)": 100.0,
        "note " * 4000 + "7": 7.0,
        **invalid_cases(
            "R$ -", "-", "abc", "1.234.567", "1,234,567", "1e-05", "9" * 400
        ),
    },
    money.decimal_comma_number: {"1,5": 1.5, "1.5": 1.5, **invalid_cases("1.234,5")},
    money.brazilian_number: {
        "1.234,50": 1234.5,
        "1.234": 1234.0,
        **invalid_cases("1,2,3"),
    },
    money.accounting_quantity: {
        "(1.200)": -1200,
        "1.200": 1200,
        **invalid_cases("1,5", "(-3)"),
    },
    money.accounting_price: {
        "R$ 12,50": 12.5,
        **invalid_cases("R$ 1.234,50", "R$ -", "R$12"),
    },
    money.accounting_fee: {"R$ -": 0.0, "R$ -1,5": 1.5, **invalid_cases("n/d")},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parser_returns_expected_value_or_null(spark, configure, reader, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    input_df = make_df(spark, "text STRING", [(text,) for text in CASES[reader]])
    assert dict(input_df.select("text", reader(col("text"))).collect()) == CASES[reader]


def test_format_brl_uses_brazilian_number_format(spark):
    amounts_df = make_df(spark, "amount DOUBLE", [(1234567.891,), (-5,), (-0.001,)])
    formatted = [
        text for (text,) in amounts_df.select(money.format_brl(col("amount"))).collect()
    ]
    assert formatted == ["R$ 1.234.567,89", "R$ -5,00", "R$ 0,00"]

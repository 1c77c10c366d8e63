"""Parse and format the number formats used in Brazilian spreadsheets and exports.

The formats conflict (`1.234` is 1.234 in `mixed_money` but 1234 in `brazilian_number`), so each
source specifies the one it uses. All parsers return null for invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

from lastro.functions.parsing import number, whole_number

_CURRENCY_PREFIX = "R$ "


def mixed_money(text: Column) -> Column:
    """Parse a manually entered amount in either format: `R$ 1.234,56` or `R$ 1,234.56`.

    Only digits, separators and minus signs are read. The last separator is the decimal separator.
    """
    cleaned = regexp_replace(text, r"[^0-9,.\-]+", "")
    has_decimal_comma = text.rlike(r",[^.,]*+\z")
    normalized = when(has_decimal_comma, translate(cleaned, ",.", "."))
    return number(normalized.otherwise(translate(cleaned, ",", "")))


def decimal_comma_number(text: Column) -> Column:
    """Parse a number without thousands separators that may use a decimal comma: `1234,5`."""
    return number(translate(text, ",", "."))


def brazilian_number(text: Column) -> Column:
    """Parse a number with dots as thousands separators and a decimal comma: `1.234,50`."""
    return number(translate(text, ",.", "."))


def accounting_quantity(text: Column) -> Column:
    """Parse an integer with dots as thousands separators, negative if in parentheses: `(1.200)`."""
    return whole_number(translate(text, "().", "-"))


def accounting_price(text: Column) -> Column:
    """Parse an amount with a currency symbol and no thousands separators: `R$ 12,50`."""
    return decimal_comma_number(replace(text, lit(_CURRENCY_PREFIX)))


def accounting_fee(text: Column) -> Column:
    """Parse like `accounting_price`, treating a dash as zero: `R$ -`."""
    return accounting_price(translate(text, "-", "0"))


def format_brl(amount: Column) -> Column:
    """Format an amount as Brazilian forms expect it: `R$ 1.234,56`."""
    formatted = format_number(F.round(amount, 2) + 0.0, 2)
    return concat(lit(_CURRENCY_PREFIX), translate(formatted, ",.", ".,"))

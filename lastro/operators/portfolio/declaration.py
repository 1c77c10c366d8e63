"""Line items for the annual Brazilian income tax return, with ready-to-paste descriptions.

Assets are reported at their opening and closing cost basis for the year. Gains and income are
reported as a single amount. No tax rates, exemptions or loss carryforwards are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    substring,
    translate,
    when,
)

from lastro.functions.amounts import total
from lastro.functions.money import format_brl
from lastro.functions.periods import Period
from lastro.operators.keyed import union_all, with_group_totals
from lastro.operators.portfolio.allocation import is_manually_tracked
from lastro.operators.portfolio.value import trades_through
from lastro.operators.stocks import reports
from lastro.operators.stocks.cost_basis import compute_report_cost_basis
from lastro.operators.wallet.cost import compute_carryover_basis
from lastro.session import checkpointed, run_in_parallel

_TEXT_COLUMNS = ("section", "item", "detail", "description")
_QUANTITY_COLUMNS = ("quantity_before", "quantity_after")
_MONEY_COLUMNS = ("value_before_brl", "value_after_brl", "amount_brl")


def build_declaration_lines(
    trades: DataFrame,
    incomes: DataFrame,
    swaps: DataFrame,
    allocations: DataFrame,
    year: int,
) -> DataFrame:
    """Build the tax return for `year`, with one row per user, `section`, `item` and `detail`.

    The sections are 'stocks', 'crypto' and 'accounts' for assets, plus 'stock_gains' (per month),
    'crypto_gains' (per coin) and 'income' (per ticker and income type, with the type in `detail`).
    """
    costed_trades, coin_positions = run_in_parallel(
        trades.sparkSession,
        lambda: checkpointed(
            compute_report_cost_basis(
                trades_through(trades, Period.year(year).last_day)
            )
        ),
        lambda: checkpointed(_compute_year_end_coin_positions(swaps, year)),
    )
    sections = {
        "stocks": _build_stock_lines(costed_trades, year),
        "crypto": _build_coin_lines(coin_positions),
        "accounts": _build_account_lines(allocations, year),
        "stock_gains": _build_stock_gain_lines(costed_trades, year),
        "crypto_gains": _build_coin_gain_lines(coin_positions),
        "income": _build_income_lines(incomes, year),
    }
    lines = union_all(
        df.withColumn("section", lit(name)) for name, df in sections.items()
    )
    tax_year = lit(year).alias("tax_year")
    rounded_amounts = ((F.round(name, 2) + 0.0).alias(name) for name in _MONEY_COLUMNS)
    return lines.select(
        "user_id", tax_year, *_TEXT_COLUMNS, *_QUANTITY_COLUMNS, *rounded_amounts
    )


def _select_line_columns(df: DataFrame, **columns: Column | str) -> DataFrame:
    exprs = {name: col(c) if isinstance(c, str) else c for name, c in columns.items()}
    return df.select("user_id", *(expr.alias(name) for name, expr in exprs.items()))


def _build_stock_lines(costed_trades: DataFrame, year: int) -> DataFrame:
    statements = reports.build_yearly_statements(costed_trades, year).filter(
        col("tax_year") == year
    )
    return _select_line_columns(
        statements.filter("opening_quantity != 0 OR closing_quantity != 0"),
        item="ticker",
        description=reports.holding_label(col("ticker"), col("closing_quantity")),
        quantity_before="opening_quantity",
        quantity_after="closing_quantity",
        value_before_brl="opening_cost",
        value_after_brl="closing_cost",
    )


def _build_stock_gain_lines(costed_trades: DataFrame, year: int) -> DataFrame:
    monthly_profit = reports.compute_monthly_profit(
        costed_trades.filter(Period.year(year).covers("trade_date"))
    )
    month = substring(col("month_start").cast("string"), 1, 7)
    description = format_string(
        "Vendas de ações em %s: %s", month, format_brl(col("sales_value"))
    )
    return _select_line_columns(
        monthly_profit.filter("sales > 0"),
        item=month,
        description=description,
        amount_brl="profit",
    )


def _compute_year_end_coin_positions(swaps: DataFrame, year: int) -> DataFrame:
    """Compute each coin's year-end quantity, cost and realised gain for `year` and the prior year."""
    cutoff_years = {"before": year - 1, "after": year}
    swaps_by_cutoff = swaps.withColumn(
        "through_year", explode(lit(list(cutoff_years.values())))
    )
    positions = compute_carryover_basis(
        swaps_by_cutoff.filter(F.year("swap_date") <= col("through_year")),
        ("user_id", "through_year"),
    )
    return positions.groupBy("user_id", "coin").agg(
        *(
            total(when(col("through_year") == cutoff_year, col(measure))).alias(
                f"{measure}_{suffix}"
            )
            for suffix, cutoff_year in cutoff_years.items()
            for measure in ("quantity", "cost_brl", "realized_brl")
        )
    )


def _build_coin_lines(coin_positions: DataFrame) -> DataFrame:
    formatted_quantity = translate(
        F.expr("format_number(quantity_after, '0.########')"), ".", ","
    )
    return _select_line_columns(
        coin_positions.filter("quantity_before > 0 OR quantity_after > 0"),
        item="coin",
        description=format_string("%s - %s unidades", "coin", formatted_quantity),
        quantity_before="quantity_before",
        quantity_after="quantity_after",
        value_before_brl="cost_brl_before",
        value_after_brl="cost_brl_after",
    )


def _build_coin_gain_lines(coin_positions: DataFrame) -> DataFrame:
    gain = col("realized_brl_after") - col("realized_brl_before")
    description = format_string(
        "Resultado das vendas de %s: %s", "coin", format_brl(gain)
    )
    return _select_line_columns(
        coin_positions.filter(F.round(gain, 2) != 0),
        item="coin",
        description=description,
        amount_brl=gain,
    )


def _build_account_lines(allocations: DataFrame, year: int) -> DataFrame:
    """Report manually tracked balances from the user's latest recorded month as of each year end."""
    month = col("year_month")
    with_cutoffs = with_group_totals(
        allocations.filter(month <= Period.year(year).last_day),
        ["user_id"],
        before=F.max(when(F.year(month) < year, month)),
        after=F.max(month),
    )
    per_account = with_cutoffs.filter(is_manually_tracked()).groupBy(
        "user_id", "macroallocation"
    )
    balances = per_account.agg(
        *(
            total(when(month == col(cutoff_col), col("amount"))).alias(cutoff_col)
            for cutoff_col in ("before", "after")
        )
    )
    description = format_string(
        "Saldo em %s: %s", "macroallocation", format_brl(col("after"))
    )
    return _select_line_columns(
        balances.filter("before != 0 OR after != 0"),
        item="macroallocation",
        description=description,
        value_before_brl="before",
        value_after_brl="after",
    )


def _build_income_lines(incomes: DataFrame, year: int) -> DataFrame:
    yearly_income = reports.compute_yearly_income(
        incomes.filter(Period.year(year).covers("income_date"))
    )
    description = format_string(
        "%s - %s: %s", "ticker", "income_type", format_brl(col("income"))
    )
    return _select_line_columns(
        yearly_income,
        item="ticker",
        detail="income_type",
        description=description,
        amount_brl="income",
    )

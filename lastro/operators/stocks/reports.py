"""Income-tax and profit reports on stock trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from lastro.functions.amounts import (
    SHARE_DECIMALS,
    FixedPointAmount,
    exact_sum,
    zero_if_null,
    total,
)
from lastro.functions.periods import Period
from lastro.operators.stocks.cost_basis import (
    compute_report_cost_basis,
    position_at_cost,
)
from lastro.operators.stocks.holdings import cash_paid
from lastro.operators.timeline import fill_forward, compute_running_totals, valid_until
from lastro.schemas import POSITION_KEY

_MEASURES = ("total_invested", "quantity", "profit")
_CUTOFFS = ("old", "current")


def holding_label(ticker: Column, quantity: Column) -> Column:
    """Format the description of a share holding for the tax return."""
    shares = quantity.try_cast("long").cast("string")
    return concat(ticker, lit(" - "), shares, lit(" ações emitidas"))


def realized_profit() -> Column:
    """Return an aggregate expression for total sale gains over average cost, net of fees."""
    quantity = col("quantity")
    gain = -quantity * (col("price") - col("avg_price")) - col("taxes")
    return total(when(quantity < 0, gain)).alias("profit")


def compute_positions_at_cutoffs(trades: DataFrame, period: Period) -> DataFrame:
    """Compute exact position totals before the period (`_old`) and at its end (`_current`).

    `total_invested` is the cash paid for buys and never decreases. `profit` here is the net cash
    flow of all trades, not the realized gain.
    """
    measure_exprs = {
        "total_invested": when(col("quantity") > 0, cash_paid()),
        "quantity": col("quantity"),
        "profit": -cash_paid(),
    }
    filters = {"old": col("trade_date") < period.first_day, "current": lit(True)}
    sums = [
        exact_sum(when(filters[cutoff], measure_exprs[name]), SHARE_DECIMALS).alias(
            f"{name}_{cutoff}"
        )
        for name in _MEASURES
        for cutoff in _CUTOFFS
    ]
    return (
        trades.filter(col("trade_date") <= period.last_day)
        .groupBy(*POSITION_KEY)
        .agg(*sums)
    )


def build_tax_holdings_report(trades: DataFrame, period: Period) -> DataFrame:
    """Report positions that changed in the period, sorted by user and descending quantity.

    A position with no sale proceeds yet reports a profit of 0 rather than its entire cost as a
    loss.
    """

    def reported_profit(cutoff: str) -> Column:
        profit = col(f"profit_{cutoff}")
        return when(profit + col(f"total_invested_{cutoff}") == 0, 0.0).otherwise(
            profit
        )

    def measures_at(cutoff: str) -> Column:
        return array(*(f"{name}_{cutoff}" for name in _MEASURES))

    changed = (
        compute_positions_at_cutoffs(trades, period)
        .withColumns(
            {f"profit_{cutoff}": reported_profit(cutoff) for cutoff in _CUTOFFS}
        )
        .filter(measures_at("old") != measures_at("current"))
    )
    label = holding_label(col("ticker"), col("quantity_current")).alias(
        "discrimination"
    )
    report = changed.select(*POSITION_KEY, label, *changed.drop(*POSITION_KEY).columns)
    return report.orderBy(
        "user_id", desc("quantity_current"), desc("quantity_old"), "ticker"
    )


def build_period_report(
    trades: DataFrame, period: Period, by_load_order: bool = False
) -> DataFrame:
    """Report the closing cost, fees and realized profit of each position traded in the period.

    By default, the order of the last day's trades is treated as unreliable: the closing state is
    the day's lowest holding if it resulted from a sale, otherwise the day's highest. This can be
    wrong on a day with both sales and buys. Set `by_load_order` to use the state after the day's
    last loaded trade instead.
    """
    holding = col("current_quantity")
    trade_seq = col("trade_seq")
    state = struct("quantity", holding, position_at_cost().alias("current_position"))
    if by_load_order:
        closing = max_by(state, "movement_no")
    else:
        lowest = max_by(state, struct("trade_date", -holding, -trade_seq))
        highest = max_by(state, struct("trade_date", holding, -trade_seq))
        closing = when(lowest["quantity"] < 0, lowest).otherwise(highest)

    history = compute_report_cost_basis(
        trades.filter(col("trade_date") <= period.last_day)
    )
    return (
        history.filter(period.covers("trade_date"))
        .groupBy(*POSITION_KEY)
        .agg(
            F.max("trade_date").alias("last_trade_date"),
            closing["current_quantity"].alias("current_quantity"),
            closing["current_position"].alias("current_position"),
            F.sum("taxes").alias("taxes"),
            realized_profit(),
        )
    )


def compute_monthly_profit(costed_trades: DataFrame) -> DataFrame:
    """Compute each user's monthly sales, fees and realized profit, plus year-to-date profit."""
    is_sale = col("quantity") < 0
    per_month = costed_trades.groupBy(
        "user_id", trunc("trade_date", "month").alias("month_start")
    )
    monthly_totals = per_month.agg(
        count_if(is_sale).alias("sales"),
        total(when(is_sale, -col("quantity") * col("price"))).alias("sales_value"),
        F.sum("taxes").alias("taxes"),
        realized_profit(),
    )
    ytd_window = Window.partitionBy("user_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_totals.withColumn(
        "profit_year_to_date", F.sum("profit").over(ytd_window)
    )


def build_yearly_statements(costed_trades: DataFrame, last_year: int) -> DataFrame:
    """Report opening and closing state, fees and profit per year a position is traded or held."""
    closing = struct(
        max_by("current_quantity", "movement_no").alias("quantity"),
        max_by(position_at_cost(), "movement_no").alias("cost"),
    )
    traded_years = (
        costed_trades.filter(F.year("trade_date") <= last_year)
        .groupBy(*POSITION_KEY, F.year("trade_date").alias("tax_year"))
        .agg(closing.alias("closing"), F.sum("taxes").alias("taxes"), realized_profit())
    )
    previous = lag("closing").over(
        Window.partitionBy(*POSITION_KEY).orderBy("tax_year")
    )
    with_previous = traded_years.withColumns(
        {"previous": previous, "traded_year": col("tax_year")}
    )

    is_traded = col("tax_year") == col("traded_year")
    opening = when(is_traded, col("previous")).otherwise(col("closing"))
    all_years = fill_forward(with_previous, POSITION_KEY, "tax_year", lit(last_year))
    return all_years.filter(is_traded | (col("closing.quantity") != 0)).select(
        *POSITION_KEY,
        "tax_year",
        zero_if_null(opening["quantity"]).alias("opening_quantity"),
        zero_if_null(opening["cost"]).alias("opening_cost"),
        col("closing.quantity").alias("closing_quantity"),
        col("closing.cost").alias("closing_cost"),
        zero_if_null(when(is_traded, col("taxes"))).alias("taxes"),
        zero_if_null(when(is_traded, col("profit"))).alias("profit"),
    )


def compute_yearly_income(incomes: DataFrame) -> DataFrame:
    """Count payments and distinct sources and sum income per user, year, ticker and income type."""
    year = F.year("income_date").alias("tax_year")
    return incomes.groupBy("user_id", year, "ticker", "income_type").agg(
        count("*").alias("payments"),
        count_distinct("income_source").alias("sources"),
        total("amount").alias("income"),
    )


def with_year_end_quantity(df: DataFrame, trades: DataFrame) -> DataFrame:
    """Add the position's holding at the end of `tax_year`; null if it had no trade by then."""
    with_year = trades.withColumn("since", F.year("trade_date"))
    per_year = compute_running_totals(
        with_year,
        POSITION_KEY,
        "since",
        FixedPointAmount.of("quantity"),
        "year_end_quantity",
    )
    intervals = per_year.select(
        struct(*POSITION_KEY).alias("position"),
        "since",
        valid_until(POSITION_KEY, "since", lit(None)).alias("until"),
        "year_end_quantity",
    )
    year = col("tax_year")
    in_interval = year.between(col("since"), coalesce("until", year))
    joined = df.join(
        intervals, (struct(*POSITION_KEY) == col("position")) & in_interval, "left"
    )
    return joined.select(*df.columns, "year_end_quantity")

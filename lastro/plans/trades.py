"""Loading stock trades and income, and maintaining cost basis."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastro import schemas
from lastro.functions.periods import Period
from lastro.jobs import summaries
from lastro.jobs import trades as jobs
from lastro.jobs.ledger import load_rewards
from lastro.operators.keyed import lookup, union_all
from lastro.operators.stocks import cost_basis, holdings, sheets
from lastro.operators.stocks.cost_basis import STATE_COLUMNS
from lastro.plans.defaults import FIRST_DAY, LAST_DAY, SNAPSHOT_DAY
from lastro.schemas import FILE_ORDER, POSITION_KEY, TRADE_KEY
from lastro.sources.inputs import Inputs
from lastro.sources.sql import run_sql, load_stored_tables
from lastro.sources.warehouse import Warehouse

SALES_WITH_CLOSING_PRICE = """
    SELECT t.trade_seq, t.user_id, t.trade_date, t.ticker, t.quantity, t.price, t.taxes,
           -t.quantity * t.price - t.taxes AS proceeds, q.quote_value AS close_price
    FROM stock_trades t
    LEFT JOIN quotations q
      ON q.asset = t.ticker AND q.quote_date = t.trade_date AND q.currency = 'BRL'
    WHERE t.quantity < 0
      AND t.trade_date BETWEEN :first_day AND :last_day
      AND (:ticker IS NULL OR t.ticker = :ticker)
"""


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current position and average cost per user and ticker."""
    states = cost_basis.compute_final_states(Inputs(spark, data_dir).stock_trades)
    column_renames = {"trade_date": "last_trade_date", "trade_seq": "last_trade_seq"}
    positions = states.withColumn("current_position", cost_basis.position_at_cost())
    return positions.withColumnsRenamed(column_renames)


def average_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return average cost and holding after each trade, optionally filtered by ticker or period."""
    inputs = Inputs(spark, data_dir)
    trades = inputs.trades_through(last_day) if last_day else inputs.stock_trades
    if ticker is not None:
        trades = trades.filter(col("ticker") == ticker)
    history = cost_basis.compute_report_cost_basis(trades).select(
        "trade_seq", *TRADE_KEY, "taxes", *STATE_COLUMNS
    )
    # The average depends on earlier trades, so only the start-date filter cannot be pushed down.
    return history.filter(col("trade_date") >= first_day) if first_day else history


def running_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the running quantity held after it."""
    return holdings.compute_running_holdings(Inputs(spark, data_dir).stock_trades)


def open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held tickers with their holder counts and price request symbols."""
    trades = Inputs(spark, data_dir).stock_trades
    return holdings.get_held_tickers(
        summaries.read_holdings(trades, Warehouse(spark, data_dir))
    )


def trades_in_period(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a period's trades with their stored states, reading only its year partitions."""
    warehouse = Warehouse(spark, output_dir)
    jobs.bootstrap_trades(Inputs(spark, data_dir).stock_trades, warehouse)
    trades = warehouse.table(schemas.TRADES).read(period=Period(first_day, last_day))
    return trades.drop("processed_at", "line_id")


def rebuild_cost_basis(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recompute the average cost and holding of every stored trade and write them back."""
    warehouse = Warehouse(spark, output_dir)
    trades = warehouse.table(schemas.TRADES).read_or(
        Inputs(spark, data_dir).stock_trades
    )
    return jobs.rebuild_cost_basis(trades, warehouse).drop("processed_at", "line_id")


def average_cost_seeded(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = SNAPSHOT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a position snapshot as of `snapshot_day` and seed later trades' cost basis from it."""
    trades = Inputs(spark, data_dir).stock_trades.select(*cost_basis.COST_INPUT_COLUMNS)
    snapshot = jobs.write_position_snapshot(
        trades, snapshot_day, Warehouse(spark, output_dir)
    )
    later_trades = trades.filter(col("trade_date") > snapshot_day)
    return cost_basis.continue_cost_basis(
        later_trades, snapshot, show_start=True
    ).select(
        "trade_seq",
        *POSITION_KEY,
        "trade_date",
        "start_avg_price",
        "start_quantity",
        *STATE_COLUMNS,
    )


def normalize_trade_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually maintained trade sheet into typed columns, flagging unparseable values."""
    return sheets.normalize_trade_sheet(Inputs(spark, data_dir).trade_sheet).select(
        "line_id",
        *TRADE_KEY,
        "taxes",
        "price_defaulted",
        "taxes_defaulted",
        "reject_reason",
    )


def incremental_trade_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the trade sheet and return the trade table, flagging newly loaded rows with `is_new`."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    jobs.bootstrap_trades(inputs.stock_trades, warehouse)
    trades = jobs.load_trade_sheet(inputs.trade_sheet, warehouse).with_actions()
    return trades.select(
        *TRADE_KEY, "taxes", *STATE_COLUMNS, (col("action") != "kept").alias("is_new")
    )


def positions_after_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the trade sheet and return each position's starting state for the next load."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    jobs.bootstrap_trades(inputs.stock_trades, warehouse)
    jobs.load_trade_sheet(inputs.trade_sheet, warehouse)
    select_exprs = (
        "trade_date AS last_trade_date",
        *STATE_COLUMNS,
        "quantity AS net_quantity",
    )
    return (
        summaries.get_position_summary(warehouse)
        .read()
        .selectExpr(*POSITION_KEY, *select_exprs)
    )


def caller_keyed_load(
    spark: SparkSession,
    data_dir: str,
    *,
    trade_key: str = "user_id,trade_date,ticker,quantity,price,line_id",
    earning_key: str = "user_id,event_id,currency,source",
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the trade sheet and the rewards into new tables using caller-specified keys.

    The default keys preserve identical same-day trades, and same-second rewards in different coins
    or programmes. Later loads into the same warehouse reuse the chosen keys. Returns the union of
    both tables, where `overwritten` counts the rows that each stored row replaced. `earning_key`
    accepts the ledger's column name `coin` as an alias for `currency`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    trade_key_columns = trade_key.split(",")
    earning_key_columns = [
        "currency" if name == "coin" else name for name in earning_key.split(",")
    ]
    schemas.EARNINGS.check_key(earning_key_columns)
    trades = jobs.load_trade_sheet(
        inputs.trade_sheet, warehouse, trade_key_columns
    ).after()
    warehouse.choose_keys({schemas.EARNINGS: earning_key_columns})
    earnings = load_rewards(inputs.ledger_entries, warehouse).after()

    valid_trades = sheets.check_trade_sheet(inputs.trade_sheet).accepted
    outputs = [
        lookup(
            trades, valid_trades.groupBy(*trade_key_columns).count(), trade_key_columns
        ).selectExpr(
            *(
                "'trades' AS table_name",
                "line_id",
                "user_id",
                "trade_date AS entry_date",
            ),
            *("ticker AS asset", "quantity", "string(NULL) AS source", *STATE_COLUMNS),
            "coalesce(count - 1, 0) AS overwritten",
        ),
        earnings.selectExpr(
            *(
                "'earnings' AS table_name",
                "line_id",
                "user_id",
                "earning_date AS entry_date",
            ),
            *(
                "currency AS asset",
                "earning_amount AS quantity",
                "source",
                "overwritten",
            ),
        ),
    ]
    return union_all(outputs)


def backdated_trade_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Restate the stored trades that follow a back-dated one; return their old and new states."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    jobs.bootstrap_trades(inputs.stock_trades, warehouse)
    load = jobs.restate_backdated_trades(inputs.trade_sheet, warehouse)
    join_key = ["trade_seq", *POSITION_KEY, "trade_date"]
    old_states = (
        load.replaced()
        .select(*join_key, *STATE_COLUMNS)
        .toDF(*join_key, "old_avg_price", "old_quantity")
    )
    new_states = (
        load.loaded()
        .select(*join_key, *STATE_COLUMNS)
        .toDF(*join_key, "new_avg_price", "new_quantity")
    )
    return old_states.join(new_states, join_key)


def legacy_sheet_cleanse(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse typed trades from exports of the legacy portfolio sheet with Portuguese headers."""
    files = Inputs(spark, data_dir).export_files
    trades = jobs.cleanse_legacy_sheets(files, Warehouse(spark, output_dir))
    return trades.select(*FILE_ORDER, *TRADE_KEY, "taxes")


def legacy_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    with_stored_trades: bool = False,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load headerless Brazilian-format trade files and return the target table.

    The target is the legacy trade table, or the main trade table if `with_stored_trades` is set.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    if with_stored_trades:
        jobs.bootstrap_trades(inputs.stock_trades, warehouse)
    spec = schemas.TRADES if with_stored_trades else schemas.LEGACY_TRADES
    load = jobs.load_legacy_trades(inputs.export_files, spec, warehouse)
    return load.after().select(*TRADE_KEY, "taxes", *STATE_COLUMNS)


def trade_history_consolidation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Merge stored trades, the sheet and legacy files into one history and restate cost basis."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    stored_trades = warehouse.table(schemas.TRADES).read_or(inputs.stock_trades)
    merged = jobs.consolidate_history(
        stored_trades, inputs.trade_sheet, inputs.export_files, warehouse
    )
    return merged.select(
        *TRADE_KEY, "taxes", "origin", "dropped_copies", *STATE_COLUMNS
    )


def dividend_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the dividend and income sheet and return the income table."""
    sheet = Inputs(spark, data_dir).income_sheet
    load = jobs.load_income_sheet(sheet, Warehouse(spark, output_dir, load_time))
    return load.after().drop("processed_at")


def oversold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods with a negative holding, which suggest missing or mistyped trades."""
    return holdings.find_oversold_periods(Inputs(spark, data_dir).stock_trades)


def trade_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trades whose entered price is far from that week's market price."""
    inputs = Inputs(spark, data_dir)
    return holdings.find_off_market_trades(inputs.stock_trades, inputs.quotations)


def sql_trade_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    ticker: str | None = None,
) -> DataFrame:
    """Return a period's sales joined to daily closing prices, optionally filtered by ticker."""
    parameters = {"first_day": first_day, "last_day": last_day, "ticker": ticker}
    tables = load_stored_tables(Inputs(spark, data_dir), Period(first_day, last_day))
    return run_sql(spark, tables, SALES_WITH_CLOSING_PRICE, parameters)

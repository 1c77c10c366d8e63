"""Decoding provider payloads and loading the price table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from lastro.jobs import quotes as jobs
from lastro.jobs.refresh import run_daily_refresh
from lastro.jobs.summaries import (
    get_series_date_summary,
    read_latest_quote_dates,
    read_holdings,
)
from lastro.markets import BRL, INTERBANK_RATE, PERCENT
from lastro.operators.keyed import union_all
from lastro.operators.quotes import loading
from lastro.operators.quotes.prices import is_series
from lastro.operators.stocks.holdings import get_held_tickers
from lastro.plans.defaults import AS_OF, FIRST_DAY
from lastro.schemas import QUOTE_KEY, SERIES_KEY
from lastro.sources.inputs import Inputs
from lastro.sources.payloads import (
    ARRIVAL_ORDER,
    CANDLES,
    EXCHANGE_RATES,
    INTEREST_RATES,
    readable_quotes,
)
from lastro.sources.warehouse import Warehouse


def _read_stored_dates(inputs: Inputs) -> DataFrame:
    return read_latest_quote_dates(
        inputs.quotations, Warehouse(inputs.spark, inputs.folder)
    )


def fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dated bid prices from the exchange-rate payloads."""
    payloads = Inputs(spark, data_dir).quote_payloads
    return readable_quotes(payloads, [EXCHANGE_RATES]).drop("provider")


def candle_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dated closing prices from the daily candle payloads."""
    return readable_quotes(Inputs(spark, data_dir).quote_payloads, [CANDLES]).drop(
        "provider"
    )


def equity_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one closing price per share or index symbol and local trading day."""
    return loading.extract_closing_prices(Inputs(spark, data_dir).quote_payloads)


def rate_series_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = loading.INTERBANK_RATE_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Extract the monthly interbank rate from the interest-rate payloads."""
    return loading.extract_interbank_rates(
        Inputs(spark, data_dir).quote_payloads, start_date, as_of
    )


def payload_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine payloads that yield no quotes or only partly parse; return them with reasons."""
    payloads = Inputs(spark, data_dir).quote_payloads
    rejects = jobs.quarantine_payloads(payloads, Warehouse(spark, output_dir))
    return rejects.drop("landed_at", "body")


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates whose price differs between responses from the same provider."""
    return loading.find_revisions(
        readable_quotes(Inputs(spark, data_dir).quote_payloads)
    )


def quote_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored date of every price series, including unregistered ones."""
    return loading.get_high_water_marks(_read_stored_dates(Inputs(spark, data_dir)))


def quote_fetch_windows(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each series' high-water mark and the next date range for fetchers to request."""
    inputs = Inputs(spark, data_dir)
    return loading.build_fetch_windows(
        inputs.quote_series, _read_stored_dates(inputs), as_of
    ).select(
        "series_id",
        "provider",
        "request_symbol",
        *SERIES_KEY,
        "last_stored_date",
        "window_start",
        "window_end",
        "window_days",
    )


def quote_requests(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the paginated requests fetchers need to update registered series and held tickers."""
    inputs = Inputs(spark, data_dir)
    holdings = read_holdings(inputs.stock_trades, Warehouse(spark, data_dir))
    series = union_all(
        [
            inputs.quote_series,
            loading.build_held_ticker_series(get_held_tickers(holdings)),
        ]
    )
    return loading.build_requests(
        loading.build_fetch_windows(series, _read_stored_dates(inputs), as_of)
    )


def incremental_quote_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    series_id: int | None = None,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Incrementally load one or all registered series and return the price table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    series = inputs.quote_series
    if series_id is not None:
        series = series.filter(col("series_id") == series_id)
    jobs.bootstrap_prices(inputs.quotations, warehouse)
    load = jobs.load_series(series, inputs.quote_payloads, warehouse, as_of)
    return load.with_actions().select(*QUOTE_KEY, "quote_value", "action")


def series_dates_after_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the registered series and return the high-water marks for the next load."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    jobs.bootstrap_prices(inputs.quotations, warehouse)
    jobs.load_series(inputs.quote_series, inputs.quote_payloads, warehouse, as_of)
    return (
        get_series_date_summary(warehouse)
        .read()
        .withColumnRenamed("quote_date", "last_stored_date")
    )


def single_series_load(
    spark: SparkSession,
    data_dir: str,
    *,
    provider: str | None = None,
    symbol: str | None = None,
    asset: str | None = None,
    currency: str | None = None,
    start_date: date | None = None,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load one series, registered or not, and return it in date order with its previous values.

    Without `start_date`, the load resumes from the high-water mark. The symbol must match exactly.
    If no series is specified, the interbank rate is loaded, by default with its full history.
    """
    series_fields = (provider, symbol, asset, currency)
    if not any(series_fields):
        series_fields = (
            INTEREST_RATES.name,
            *INTEREST_RATES.symbols,
            INTERBANK_RATE,
            PERCENT,
        )
        start_date = start_date or loading.INTERBANK_RATE_START
    series = loading.build_ad_hoc_series(spark, *series_fields, start_date)
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    jobs.bootstrap_prices(inputs.quotations, warehouse)
    load = jobs.load_series(series, inputs.quote_payloads, warehouse, as_of)

    old_values = load.before().select(*QUOTE_KEY, col("quote_value").alias("old_value"))
    quotes = (
        load.with_actions()
        .filter(is_series(*series_fields[2:]))
        .join(old_values, list(QUOTE_KEY), "left")
    )
    row_no = (
        row_number()
        .over(Window.partitionBy(*SERIES_KEY).orderBy("quote_date"))
        .cast("long")
    )
    numbered_quotes = quotes.select(
        *QUOTE_KEY, row_no.alias("row_no"), "old_value", "quote_value", "action"
    )
    return numbered_quotes.orderBy("quote_date")


def held_ticker_quote_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    start_date: date | None = None,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load and return BRL prices for every ticker held by at least one user."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    holdings = read_holdings(inputs.stock_trades, warehouse)
    jobs.bootstrap_prices(inputs.quotations, warehouse)
    load = jobs.load_held_tickers(
        holdings, inputs.quote_payloads, warehouse, as_of, start_date
    )
    return (
        load.with_actions()
        .filter(col("currency") == BRL)
        .join(get_held_tickers(holdings), col("asset") == col("ticker"), "left_semi")
        .select(*QUOTE_KEY, "quote_value", (col("action") != "kept").alias("is_new"))
    )


def quote_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = FIRST_DAY,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Backfill all registered series from `start_date` and return the prices that changed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    jobs.bootstrap_prices(inputs.quotations, warehouse)
    load = jobs.load_series(
        inputs.quote_series, inputs.quote_payloads, warehouse, as_of, start_date
    )
    return loading.detect_price_changes(load.replaced(), load.loaded())


def keyed_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the provider's latest value for each local share price, preserving load timestamps.

    A price that the provider has withdrawn is set to null. Returns the price table.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    jobs.bootstrap_prices(inputs.quotations, warehouse)
    updates = loading.extract_share_price_updates(inputs.quote_payloads)
    supplied_columns = ["quote_value", "payload_id"]
    load = jobs.upsert_prices(
        updates, warehouse, supplied=supplied_columns, order=ARRIVAL_ORDER
    )
    processed_date = col("processed_at").cast("date").alias("processed_date")
    return load.with_actions().select(
        *QUOTE_KEY, "quote_value", processed_date, "action"
    )


def daily_refresh_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    run_id: str | None = None,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Run or resume the daily series, held-ticker and ledger loads; return their counts."""
    warehouse = Warehouse(spark, output_dir, load_time)
    return run_daily_refresh(Inputs(spark, data_dir), warehouse, as_of, run_id)

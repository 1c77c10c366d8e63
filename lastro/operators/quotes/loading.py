"""Plan incremental fetch windows for each series and extract quotes from provider payloads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    upper,
    when,
)

from lastro.markets import BRL, INTERBANK_RATE, PERCENT, SHARE_SYMBOL_SUFFIX
from lastro.operators.keyed import get_distinct_keys, keep_last_per_key, lookup
from lastro.schemas import QUOTE_KEY, SERIES_KEY
from lastro.sources import payloads as decoding
from lastro.sources.payloads import ARRIVAL_ORDER

# Default start dates for series with no stored quotes and no explicit start date.
DEFAULT_START = date(2020, 1, 2)
INTERBANK_RATE_START = date(2000, 1, 1)

# Maximum number of daily values a provider returns per response.
MAX_REQUEST_DAYS = 1_000

# Relative tolerance for treating a reloaded price as equal to the stored one.
_SAME_PRICE_TOLERANCE = 1e-9

_SOURCE_KEY = ("provider", "symbol")


def request_symbol(series: DataFrame) -> Column:
    """Return `request_symbol` if present, otherwise `symbol` in the case its provider expects."""
    if "request_symbol" in series.columns:
        return col("request_symbol")
    uppercase_providers = [
        provider.name for provider in decoding.PROVIDERS if provider.upper_case_symbols
    ]
    return when(col("provider").isin(uppercase_providers), upper("symbol")).otherwise(
        col("symbol")
    )


def get_high_water_marks(quotations: DataFrame) -> DataFrame:
    """Return the `last_stored_date` of each series. Dates with a null value count as stored."""
    return quotations.groupBy(*SERIES_KEY).agg(
        F.max("quote_date").alias("last_stored_date")
    )


def build_fetch_windows(
    series: DataFrame,
    quotations: DataFrame,
    as_of: date,
    start_date: date | None = None,
) -> DataFrame:
    """Add the inclusive date range to fetch, `window_start` to `window_end`, to each series row.

    The resume date is the first non-null of `start_date`, the series' own start date, the day
    after its high-water mark and the default. The window starts `lookback_days` earlier, because
    a provider's latest candle may have been incomplete when it was stored.
    """
    start_override = lit(start_date).cast("date")
    next_day = date_add("last_stored_date", 1)
    resume_date = coalesce(start_override, "start_date", next_day, lit(DEFAULT_START))
    first_day = date_sub(resume_date, "lookback_days")
    return lookup(series, get_high_water_marks(quotations), SERIES_KEY).withColumns(
        {
            "request_symbol": request_symbol(series),
            "window_start": first_day,
            "window_end": lit(as_of),
            "window_days": greatest(datediff(lit(as_of), first_day) + 1, lit(0)),
        }
    )


def build_requests(windows: DataFrame) -> DataFrame:
    """Merge windows per provider and symbol, then paginate them to avoid truncated responses."""
    grouped = windows.filter(col("window_days") > 0).groupBy(
        "provider", "request_symbol"
    )
    merged_windows = grouped.agg(
        F.min("window_start").alias("start"), F.max("window_end").alias("end")
    )
    offsets = sequence(lit(0), datediff("end", "start"), lit(MAX_REQUEST_DAYS))
    first_day = date_add("start", "offset")
    last_day = least(date_add(first_day, MAX_REQUEST_DAYS - 1), "end")
    return merged_windows.withColumn("offset", explode(offsets)).select(
        "provider",
        "request_symbol",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        decoding.format_request_date(first_day).alias("start_parameter"),
        decoding.format_request_date(last_day).alias("end_parameter"),
    )


def build_full_history_windows(series: DataFrame, as_of: date) -> DataFrame:
    """Build windows covering all dates through `as_of`, so historical quotes can be corrected."""
    bounds = {"window_start": lit("0001-01-01").cast("date"), "window_end": lit(as_of)}
    return series.withColumns({"request_symbol": request_symbol(series), **bounds})


def build_held_ticker_series(held_tickers: DataFrame) -> DataFrame:
    """Build series rows for loading the BRL prices of each `ticker` and `symbol` pair."""
    return held_tickers.select(
        lit(decoding.EQUITIES.name).alias("provider"),
        "symbol",
        col("ticker").alias("asset"),
        lit(BRL).alias("currency"),
        lit(None).cast("date").alias("start_date"),
        lit(0).alias("lookback_days"),
    )


def build_ad_hoc_series(
    spark: SparkSession,
    provider: str,
    symbol: str,
    asset: str,
    currency: str,
    start: date | None,
) -> DataFrame:
    """Build an ad hoc series row. Only candle series without a `start` get a one-day lookback."""
    known_providers = [source.name for source in decoding.PROVIDERS]
    if provider not in known_providers:
        raise ValueError(
            f"Unknown provider {provider!r}; choose one of {', '.join(known_providers)}"
        )
    if None in (symbol, asset, currency):
        raise ValueError("A series needs a provider, a symbol, an asset and a currency")
    fields = zip(
        (*_SOURCE_KEY, "request_symbol", *SERIES_KEY),
        (provider, symbol, symbol, asset, currency),
    )
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in fields),
        lit(start).cast("date").alias("start_date"),
        lit(int(provider == decoding.CANDLES.name and not start)).alias(
            "lookback_days"
        ),
    )


def filter_payloads_by_series(payloads: DataFrame, series: DataFrame) -> DataFrame:
    """Keep payloads that match a series on provider and symbol, without parsing their bodies."""
    source_keys = series.select("provider", request_symbol(series).alias("symbol"))
    return payloads.join(
        get_distinct_keys(source_keys), list(_SOURCE_KEY), "left_semi"
    ).select(*payloads.columns)


def select_quotes_in_windows(quotes: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the latest valid quote per series and date within the series' fetch window.

    All windows of a series have the same end date, so duplicate series rows are merged into the
    widest window before the join to prevent fan-out.
    """
    merged_windows = windows.groupBy(
        "provider", col("request_symbol").alias("symbol"), *SERIES_KEY
    ).agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
    )
    is_in_window = col("quote_date").between(col("window_start"), col("window_end"))
    matched_quotes = quotes.join(merged_windows, list(_SOURCE_KEY)).filter(is_in_window)
    return _deduplicate_quotes(matched_quotes, QUOTE_KEY)


def extract_closing_prices(payloads: DataFrame) -> DataFrame:
    """Return the equities provider's latest valid quote per symbol and trading day."""
    quotes = decoding.readable_quotes(payloads, [decoding.EQUITIES])
    return _deduplicate_quotes(quotes, ("symbol", "quote_date"))


def extract_share_price_updates(payloads: DataFrame) -> DataFrame:
    """Extract all dated payload elements for domestic shares, including those with a null price."""
    domestic_payloads = payloads.filter(col("symbol").endswith(SHARE_SYMBOL_SUFFIX))
    dated_elements = decoding.explode_payloads(
        domestic_payloads, [decoding.EQUITIES]
    ).dropna(subset=["quote_date"])
    ticker = left("symbol", length("symbol") - len(SHARE_SYMBOL_SUFFIX))
    updates = dated_elements.withColumns({"asset": ticker, "currency": lit(BRL)})
    return updates.select(*QUOTE_KEY, "quote_value", *ARRIVAL_ORDER)


def extract_interbank_rates(
    payloads: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Extract monthly interbank rates from `first_day` to `last_day` inclusive, sorted by date."""
    quotes = decoding.readable_quotes(payloads, [decoding.INTEREST_RATES])
    rates = quotes.withColumns({"asset": lit(INTERBANK_RATE), "currency": lit(PERCENT)})
    rates_in_range = rates.filter(col("quote_date").between(first_day, last_day))
    return _deduplicate_quotes(rates_in_range, QUOTE_KEY).orderBy("quote_date")


def detect_price_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return changed quotes, labeled 'added' (new date), 'filled' (was null) or 'revised'."""
    old_value = col("old_value")
    new_value = col("new_value")
    stored = existing.select(
        *QUOTE_KEY, col("quote_value").alias("old_value"), lit(True).alias("was_stored")
    )
    change_kind = (
        when(col("was_stored").isNull(), "added")
        .when(old_value.isNull(), "filled")
        .when(
            F.abs(old_value - new_value) > _SAME_PRICE_TOLERANCE * F.abs(new_value),
            "revised",
        )
    )
    return (
        incoming.select(*QUOTE_KEY, col("quote_value").alias("new_value"))
        .join(stored, list(QUOTE_KEY), "left")
        .select(*QUOTE_KEY, old_value, new_value, change_kind.alias("change_kind"))
        .dropna(subset=["change_kind"])
    )


def find_revisions(quotes: DataFrame) -> DataFrame:
    """Find dates for which a provider returned multiple distinct values for the same symbol."""
    group_key = [*_SOURCE_KEY, "quote_date"]
    arrival_order = struct(*ARRIVAL_ORDER)
    per_value = quotes.groupBy(*group_key, "quote_value").agg(
        count("*").alias("seen"),
        F.min(arrival_order).alias("first"),
        F.max(arrival_order).alias("last"),
    )
    per_day = per_value.groupBy(*group_key).agg(
        F.sum("seen").alias("observations"),
        count("*").alias("distinct_values"),
        min_by("quote_value", "first").alias("first_quote"),
        max_by("quote_value", "last").alias("last_quote"),
        F.min("quote_value").alias("lowest_quote"),
        F.max("quote_value").alias("highest_quote"),
        F.max("last.payload_id").alias("last_payload_id"),
    )
    return per_day.filter(col("distinct_values") > 1)


def _deduplicate_quotes(quotes: DataFrame, key: tuple[str, ...]) -> DataFrame:
    candidates = quotes.select(*key, "quote_value", *ARRIVAL_ORDER)
    return keep_last_per_key(candidates, key, ARRIVAL_ORDER).drop("element_no")

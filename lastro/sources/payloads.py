"""Parse raw JSON responses from price providers into quote dates and values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    inline,
    posexplode_outer,
    struct,
    transform,
    translate,
    try_variant_get,
    unix_date,
    when,
)

from lastro.functions.json_arrays import parse_json_array
from lastro.functions.parsing import (
    SECONDS_PER_DAY,
    day_of_epoch,
    leading_iso_date,
    number,
    present,
)
from lastro.operators.validation import ValidationResult, with_pushdown_barrier
from lastro.session import checkpointed

# Sort order for deduplicating quotes with the same date: the last one takes precedence.
ARRIVAL_ORDER = ("payload_id", "element_no")


def _format_iso_date(day: Column) -> Column:
    return day.cast("string")


def _format_compact_date(day: Column) -> Column:
    return translate(_format_iso_date(day), "-", "")


def _format_epoch_millis(day: Column) -> Column:
    return (unix_date(day).cast("long") * (SECONDS_PER_DAY * 1000)).cast("string")


@dataclass(frozen=True)
class Provider:
    """A provider's payload format: the JSON paths of the date and value in each array element.

    `symbols` restricts a provider to the series with a known format. `upper_case_symbols` means
    that its responses use the upper-cased symbol. `write_date` formats a date for requests to
    the provider.
    """

    name: str
    date_path: str
    read_date: Callable[[Column], Column]
    value_path: str
    symbols: tuple[str, ...] = ()
    upper_case_symbols: bool = False
    write_date: Callable[[Column], Column] = _format_iso_date

    @property
    def sent_payload(self) -> Column:
        matches_provider = col("provider") == self.name
        return (
            matches_provider & col("symbol").isin(*self.symbols)
            if self.symbols
            else matches_provider
        )


EXCHANGE_RATES = Provider(
    "awesome", "$.timestamp", day_of_epoch, "$.bid", write_date=_format_compact_date
)
CANDLES = Provider(
    "binance",
    "$[0]",
    partial(day_of_epoch, ticks_per_second=1000),
    "$[4]",
    upper_case_symbols=True,
    write_date=_format_epoch_millis,
)
EQUITIES = Provider("yfinance", "$.Date", leading_iso_date, "$.Close")
INTEREST_RATES = Provider(
    "ipea",
    "$.DATE",
    leading_iso_date,
    '$["VALUE ((% a.m.))"]',
    symbols=("BM12_TJCDI12",),
)

PROVIDERS = (EXCHANGE_RATES, CANDLES, EQUITIES, INTEREST_RATES)


def explode_payloads(
    payloads: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Explode the providers' payloads into one row per array element, with a 1-based `element_no`.

    `quote_date` and `quote_value` are null if they cannot be parsed. A body that is not a
    well-formed JSON array produces no rows.
    """
    elements_df = payloads.filter(_is_known_provider(providers)).select(
        "payload_id", "provider", "symbol", parse_json_array(col("body")).alias("items")
    )
    # A non-outer explode would make Spark parse each body again to filter out empty arrays.
    elements_df = elements_df.select(
        "*", posexplode_outer("items").alias("index", "element")
    )
    elements_df = elements_df.filter(col("index").isNotNull())
    date_text, value_text = _extract_date_and_value(col("element"), providers)
    raw_quotes_df = elements_df.select(
        "payload_id",
        (col("index") + 1).alias("element_no"),
        "provider",
        "symbol",
        date_text.alias("quote_date"),
        value_text.alias("quote_value"),
    )
    return with_pushdown_barrier(
        raw_quotes_df,
        {
            "quote_date": _parse_date(col("quote_date"), providers),
            "quote_value": number(col("quote_value")),
        },
    )


def readable_quotes(
    payloads: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Return the payload elements that have both a valid date and a valid value."""
    return explode_payloads(payloads, providers).dropna(
        subset=["quote_date", "quote_value"]
    )


def find_invalid_payloads(
    payloads: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Return payloads with no quotes or any invalid ones, with `reason` and counts. No shuffle."""
    return _parse_payloads(payloads, providers).drop("quotes").dropna(subset=["reason"])


def check_payloads(
    payloads: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> ValidationResult:
    """Return the results of `readable_quotes` and `find_invalid_payloads` in one eager parse."""
    rejected_body = when(col("reason").isNotNull(), col("body"))
    parsed_df = checkpointed(
        _parse_payloads(payloads, providers).withColumn("body", rejected_body)
    )
    return ValidationResult(
        accepted=parsed_df.select("payload_id", "provider", "symbol", inline("quotes")),
        rejected=parsed_df.drop("quotes").dropna(subset=["reason"]),
    )


def _parse_payloads(payloads: DataFrame, providers: Sequence[Provider]) -> DataFrame:
    """Return each payload with its valid `quotes`, counts, and a rejection `reason` if invalid."""

    def extract_quote(element: Column, index: Column) -> Column:
        date_text, value_text = _extract_date_and_value(element, providers)
        return struct(
            (index + 1).alias("n"), date_text.alias("day"), value_text.alias("value")
        )

    def parse_quote(raw_quote: Column) -> Column:
        return struct(
            raw_quote["n"].alias("element_no"),
            _parse_date(raw_quote["day"], providers).alias("quote_date"),
            number(raw_quote["value"]).alias("quote_value"),
        )

    def is_valid_quote(quote: Column) -> Column:
        return quote["quote_date"].isNotNull() & quote["quote_value"].isNotNull()

    is_known_source = _is_known_provider(providers)
    parsed_df = with_pushdown_barrier(
        payloads, {"items": when(is_known_source, parse_json_array(col("body")))}
    )
    quotes = F.filter(
        transform(transform("items", extract_quote), parse_quote), is_valid_quote
    )
    quotes_df = with_pushdown_barrier(
        parsed_df, {"elements": array_size("items"), "quotes": quotes}
    )
    reason = (
        when(~is_known_source, "unknown_source")
        .when(present(col("body")).isNull(), "no_body")
        .when(col("elements").isNull(), "not_an_array")
        .when(col("elements") == 0, "empty_array")
        .when(col("readable_quotes") == 0, "no_quotes")
        .when(col("readable_quotes") < col("elements"), "some_unreadable")
    )
    return quotes_df.withColumn("readable_quotes", array_size("quotes")).select(
        *payloads.columns,
        reason.alias("reason"),
        "elements",
        "readable_quotes",
        "quotes",
    )


def format_request_date(
    day: Column, providers: Sequence[Provider] = PROVIDERS
) -> Column:
    """Format `day` for a request to the row's `provider`; null for an unknown provider."""
    return _dispatch_by_provider(providers, lambda provider: provider.write_date(day))


def _is_known_provider(providers: Sequence[Provider]) -> Column:
    return reduce(or_, (provider.sent_payload for provider in providers))


def _extract_date_and_value(
    element: Column, providers: Sequence[Provider]
) -> tuple[Column, Column]:
    """Extract an element's date and value as strings, from either JSON strings or JSON numbers."""
    return (
        _dispatch_by_provider(
            providers, lambda p: try_variant_get(element, p.date_path, "string")
        ),
        _dispatch_by_provider(
            providers, lambda p: try_variant_get(element, p.value_path, "string")
        ),
    )


def _parse_date(text: Column, providers: Sequence[Provider]) -> Column:
    return _dispatch_by_provider(providers, lambda provider: provider.read_date(text))


def _dispatch_by_provider(
    providers: Sequence[Provider], build_expr: Callable[[Provider], Column]
) -> Column:
    return coalesce(
        *(when(col("provider") == p.name, build_expr(p)) for p in providers)
    )

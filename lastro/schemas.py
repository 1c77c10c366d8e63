"""Schemas and keys of the input tables and the warehouse tables.

Throughout, "taxes" and "tax" are transaction fees, a positive quantity is a buy and a negative
one a sale, and timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POSITION_KEY = ("user_id", "ticker")
EVENT_KEY = ("user_id", "event_id")
SERIES_KEY = ("asset", "currency")
FILE_ORDER = ("file_id", "row_no")
QUOTE_KEY = ("quote_date", *SERIES_KEY)
TRADE_KEY = ("user_id", "trade_date", "ticker", "quantity", "price")
INCOME_KEY = ("user_id", "income_date", "ticker", "income_type", "income_source")

# Load metadata columns, as opposed to business data.
_LOAD_COLUMNS = ("processed_at", "origin", "overwritten")

SWAP_COLUMNS = (
    *EVENT_KEY,
    "swap_date",
    "received_amount",
    "paid_taxes_amount",
    "paid_amount",
    "received_currency",
    "paid_taxes_currency",
    "paid_currency",
    "exchange_name",
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, Spark DDL schema and primary key, which is empty for a log table.

    Large tables are partitioned by the year of their `dated_by` column. Files are sorted by
    the key, so it should start with the column used for lookups.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def check_key(self, key: Sequence[str]) -> None:
        """Raise unless `key` consists of one or more distinct, non-metadata table columns."""
        data_columns = [name for name in self.columns if name not in _LOAD_COLUMNS]
        if not key or len(set(key) & set(data_columns)) < len(key):
            raise ValueError(
                f"{self.name} cannot be keyed by {list(key)}; choose from {data_columns}"
            )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        null_exprs = (
            f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}"
            for c in self.schema
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)


# Raw inputs. The first column is unique and defines the ingestion order.

LEDGER_ENTRIES = TableSpec(
    "ledger_entries",
    """line_id BIGINT NOT NULL, user_id BIGINT NOT NULL, utc_time STRING, account STRING,
    operation STRING, coin STRING, coin_change STRING, remark STRING,
    export_file STRING NOT NULL, landed_at TIMESTAMP_NTZ NOT NULL""",
    ("line_id",),
)
FILL_REPORTS = TableSpec(
    "fill_reports",
    """line_id BIGINT NOT NULL, user_id BIGINT NOT NULL, report_time STRING, instrument STRING,
    side STRING, base_amount STRING, fee STRING, notional STRING""",
    ("line_id",),
)
TRADE_SHEET = TableSpec(
    "trade_sheet",
    """line_id BIGINT NOT NULL, user_id BIGINT NOT NULL, date_text STRING, ticker STRING,
    quantity_text STRING, price_text STRING, taxes_text STRING""",
    ("line_id",),
)
INCOME_SHEET = TableSpec(
    "income_sheet",
    """line_id BIGINT NOT NULL, user_id BIGINT NOT NULL, date_text STRING, ticker STRING,
    income_type STRING, income_source STRING, amount_text STRING""",
    ("line_id",),
)
ALLOCATION_SHEET = TableSpec(
    "allocation_sheet",
    """line_id BIGINT NOT NULL, user_id BIGINT NOT NULL, month_text STRING, macroallocation STRING,
    amount_text STRING""",
    ("line_id",),
)
EXPORT_FILES = TableSpec(
    "export_files",
    """file_id BIGINT NOT NULL, user_id BIGINT NOT NULL, kind STRING NOT NULL,
    file_name STRING NOT NULL, landed_at TIMESTAMP_NTZ NOT NULL, body STRING""",
    ("file_id",),
)
QUOTE_PAYLOADS = TableSpec(
    "quote_payloads",
    """payload_id BIGINT NOT NULL, provider STRING NOT NULL, symbol STRING NOT NULL,
    landed_at TIMESTAMP_NTZ NOT NULL, body STRING""",
    ("payload_id",),
)

# Typed inputs: historical data that seeds the jobs, and manually maintained tables.

QUOTE_SERIES = TableSpec(
    "quote_series",
    """series_id BIGINT NOT NULL, provider STRING NOT NULL, symbol STRING NOT NULL,
    asset STRING NOT NULL, currency STRING NOT NULL, start_date DATE,
    lookback_days INT NOT NULL""",
    ("series_id",),
)
QUOTATIONS = TableSpec(
    "quotations",
    """quote_date DATE NOT NULL, asset STRING NOT NULL, currency STRING NOT NULL,
    quote_value DOUBLE, processed_at TIMESTAMP_NTZ""",
    QUOTE_KEY,
)
STOCK_TRADES = TableSpec(
    "stock_trades",
    """trade_seq BIGINT NOT NULL, user_id BIGINT NOT NULL, trade_date DATE NOT NULL,
    ticker STRING NOT NULL, quantity DOUBLE NOT NULL, price DOUBLE NOT NULL,
    taxes DOUBLE NOT NULL, processed_at TIMESTAMP_NTZ""",
    TRADE_KEY,
)
CRYPTO_SWAPS = TableSpec(
    "crypto_swaps",
    """user_id BIGINT NOT NULL, event_id STRING NOT NULL, swap_date DATE,
    received_amount DOUBLE NOT NULL, paid_taxes_amount DOUBLE NOT NULL,
    paid_amount DOUBLE NOT NULL, received_currency STRING NOT NULL, paid_taxes_currency STRING,
    paid_currency STRING, exchange_name STRING, processed_at TIMESTAMP_NTZ""",
    EVENT_KEY,
)
INSPECTED_KEYS = TableSpec(
    "inspected_keys",
    "user_id BIGINT NOT NULL, event_id STRING NOT NULL, processed_at TIMESTAMP_NTZ",
)
ALLOCATIONS = TableSpec(
    "allocations",
    """user_id BIGINT NOT NULL, year_month DATE NOT NULL, macroallocation STRING NOT NULL,
    amount DOUBLE, processed_at TIMESTAMP_NTZ""",
    ("user_id", "year_month", "macroallocation"),
)

TYPED_INPUTS = (
    QUOTE_SERIES,
    QUOTATIONS,
    STOCK_TRADES,
    CRYPTO_SWAPS,
    INSPECTED_KEYS,
    ALLOCATIONS,
)

# Tables maintained by the batch jobs.

PRICES = TableSpec(
    "quotations", f"{QUOTATIONS.ddl}, payload_id BIGINT", QUOTE_KEY, "quote_date"
)
TRADES = TableSpec(
    "trades",
    f"""{STOCK_TRADES.ddl}, avg_price DOUBLE NOT NULL, current_quantity DOUBLE NOT NULL,
    line_id BIGINT""",
    TRADE_KEY,
    "trade_date",
)
LEGACY_TRADES = TableSpec("legacy_trades", TRADES.ddl, TRADE_KEY)
SERIES_DATES = TableSpec(
    "series_dates",
    "asset STRING NOT NULL, currency STRING NOT NULL, quote_date DATE NOT NULL",
    SERIES_KEY,
)
POSITIONS = TableSpec(
    "positions",
    """user_id BIGINT NOT NULL, ticker STRING NOT NULL, trade_date DATE NOT NULL,
    trade_seq BIGINT NOT NULL, avg_price DOUBLE NOT NULL, current_quantity DOUBLE NOT NULL,
    quantity DOUBLE NOT NULL, highest_seq BIGINT NOT NULL""",
    POSITION_KEY,
)
LEGACY_POSITIONS = TableSpec("legacy_positions", POSITIONS.ddl, POSITION_KEY)
POSITION_SNAPSHOT = TableSpec(
    "position_snapshot",
    """user_id BIGINT NOT NULL, ticker STRING NOT NULL, snapshot_date DATE NOT NULL,
    avg_price DOUBLE NOT NULL, current_quantity DOUBLE NOT NULL, processed_at TIMESTAMP_NTZ""",
    POSITION_KEY,
)
INCOMES = TableSpec(
    "incomes",
    """user_id BIGINT NOT NULL, income_date DATE NOT NULL, ticker STRING NOT NULL,
    income_type STRING NOT NULL, income_source STRING NOT NULL, amount DOUBLE,
    processed_at TIMESTAMP_NTZ""",
    INCOME_KEY,
    "income_date",
)
SWAPS = TableSpec("swaps", f"{CRYPTO_SWAPS.ddl}, origin STRING", EVENT_KEY, "swap_date")
FILL_SWAPS = TableSpec("fill_swaps", CRYPTO_SWAPS.ddl)
EARNINGS = TableSpec(
    "earnings",
    """user_id BIGINT NOT NULL, event_id STRING NOT NULL, earning_date DATE NOT NULL,
    currency STRING NOT NULL, source STRING NOT NULL, earning_amount DOUBLE NOT NULL,
    processed_at TIMESTAMP_NTZ, line_id BIGINT, overwritten BIGINT""",
    EVENT_KEY,
    "earning_date",
)
BRL_DEPOSITS = TableSpec(
    "brl_deposits",
    """user_id BIGINT NOT NULL, event_id STRING NOT NULL, deposit_date DATE, value_brl DOUBLE,
    exchange_name STRING, processed_at TIMESTAMP_NTZ, line_id BIGINT""",
    EVENT_KEY,
)
POSTED_DEPOSITS = TableSpec(
    "posted_deposits",
    """file_id BIGINT NOT NULL, row_no INT NOT NULL, user_id BIGINT NOT NULL, deposit_date DATE,
    value_brl DOUBLE, exchange_name STRING, processed_at TIMESTAMP_NTZ""",
)
WITHDRAWS = TableSpec(
    "withdraws",
    """user_id BIGINT NOT NULL, event_id STRING NOT NULL, withdraw_date DATE NOT NULL,
    amount DOUBLE NOT NULL, tax DOUBLE NOT NULL, currency_amount STRING NOT NULL,
    currency_tax STRING NOT NULL, source STRING NOT NULL, destiny STRING NOT NULL,
    processed_at TIMESTAMP_NTZ""",
    EVENT_KEY,
)
BALANCES = TableSpec(
    "allocations", f"{ALLOCATIONS.ddl}, amount_defaulted BOOLEAN", ALLOCATIONS.key
)
JOURNAL = TableSpec(
    "journal",
    """user_id BIGINT NOT NULL, source STRING NOT NULL, record_id STRING NOT NULL, entry_date DATE,
    leg STRING NOT NULL, asset STRING NOT NULL, amount DOUBLE NOT NULL,
    day_end_balance DOUBLE NOT NULL""",
    dated_by="entry_date",
)
REVIEWED_KEYS = TableSpec("reviewed_keys", f"{INSPECTED_KEYS.ddl}, file_id BIGINT")
REFRESH_STAGES = TableSpec(
    "refresh_stages",
    """run_id STRING NOT NULL, stage INT NOT NULL, table_name STRING NOT NULL,
    rows_before BIGINT NOT NULL, rows_inserted BIGINT NOT NULL, rows_updated BIGINT NOT NULL,
    rows_after BIGINT NOT NULL, processed_at TIMESTAMP_NTZ""",
)
FILE_TRANSACTIONS = TableSpec(
    "file_transactions",
    """file_id BIGINT NOT NULL, user_id BIGINT NOT NULL, kind STRING NOT NULL,
    outcome STRING NOT NULL, rows_inserted BIGINT NOT NULL, rows_updated BIGINT NOT NULL,
    rows_after BIGINT NOT NULL, processed_at TIMESTAMP_NTZ""",
    ("file_id",),
)

# Tables maintained only by the streaming jobs.

_LEG_STRUCT = "STRUCT<account STRING, coin STRING, coin_change DOUBLE, remark STRING>"
_MOVEMENT_STRUCT = "STRUCT<coin STRING, amount DOUBLE>"
LEDGER_EVENTS = TableSpec(
    "ledger_events",
    f"""user_id BIGINT NOT NULL, event_id STRING NOT NULL, event_date DATE NOT NULL,
    buy {_LEG_STRUCT}, revenue {_LEG_STRUCT}, spend {_LEG_STRUCT}, sold {_LEG_STRUCT}, fee {_LEG_STRUCT}, buy_copies BIGINT,
    revenue_copies BIGINT, spend_copies BIGINT, sold_copies BIGINT, fee_copies BIGINT,
    legs_agree BOOLEAN, has_swap_legs BOOLEAN, is_clean BOOLEAN, converts BIGINT,
    first_convert {_MOVEMENT_STRUCT}, first_convert_line BIGINT, last_convert {_MOVEMENT_STRUCT},
    last_convert_line BIGINT, airdrops BIGINT, airdrop {_MOVEMENT_STRUCT}, airdrop_line BIGINT,
    rewards BIGINT, reward STRUCT<coin STRING, amount DOUBLE, source STRING>, reward_line BIGINT,
    deposit DOUBLE, deposit_line BIGINT, transfers BIGINT""",
    EVENT_KEY,
)
ARRIVED_TRADES = TableSpec(
    "arrived_trades", f"{TRADES.ddl}, back_dated BOOLEAN NOT NULL"
)
LIVE_POSITIONS = TableSpec(
    "live_positions",
    """user_id BIGINT NOT NULL, ticker STRING NOT NULL, latest_trade_date DATE NOT NULL,
    avg_price DOUBLE NOT NULL, current_quantity DOUBLE NOT NULL,
    needs_rebuild BOOLEAN NOT NULL, last_trade_seq BIGINT""",
    POSITION_KEY,
)
LIVE_PRICES = TableSpec(
    "live_prices",
    "ticker STRING NOT NULL, quote_date DATE NOT NULL, quote_value DOUBLE NOT NULL",
    ("ticker",),
)
POSITION_VALUES = TableSpec(
    "position_values",
    """user_id BIGINT NOT NULL, ticker STRING NOT NULL, quantity DOUBLE NOT NULL,
    quote_date DATE, quote_value DOUBLE, market_value DOUBLE""",
    ("ticker", "user_id"),
)
DAILY_EARNINGS = TableSpec(
    "daily_earnings",
    """earning_date DATE NOT NULL, coin STRING NOT NULL, source STRING NOT NULL,
    rewards BIGINT NOT NULL, earners BIGINT NOT NULL, amount DOUBLE NOT NULL""",
    ("earning_date", "coin", "source"),
)
REVIEW_BACKLOG = TableSpec(
    "review_backlog",
    """user_id BIGINT NOT NULL, event_id STRING NOT NULL, queued_entries BIGINT NOT NULL,
    swap_entries BIGINT NOT NULL, convert_entries BIGINT NOT NULL,
    other_entries BIGINT NOT NULL, first_line_id BIGINT NOT NULL""",
    EVENT_KEY,
)

# Schemas of the typed records parsed from raw files, by upload kind or provider.

_UPLOAD_ROW_DDL = "file_id BIGINT NOT NULL, row_no INT NOT NULL"
_UPLOADED_TRADE_DDL = f"""{_UPLOAD_ROW_DDL}, user_id BIGINT NOT NULL, trade_date DATE NOT NULL,
    ticker STRING NOT NULL, quantity DOUBLE NOT NULL, price DOUBLE NOT NULL, taxes DOUBLE NOT NULL,
    processed_at TIMESTAMP_NTZ"""
_QUOTE_DDL = """payload_id BIGINT NOT NULL, element_no INT NOT NULL, symbol STRING NOT NULL,
    quote_date DATE NOT NULL, quote_value DOUBLE NOT NULL, processed_at TIMESTAMP_NTZ"""
_RECORD_DDLS = {
    "ledger": f"""{_UPLOAD_ROW_DDL}, user_id BIGINT NOT NULL, event_id STRING NOT NULL,
        event_date DATE NOT NULL, account STRING NOT NULL, operation STRING, coin STRING NOT NULL,
        coin_change DOUBLE NOT NULL, remark STRING, processed_at TIMESTAMP_NTZ""",
    "withdrawals": f"{_UPLOAD_ROW_DDL}, {WITHDRAWS.ddl}",
    "deposit_postings": POSTED_DEPOSITS.ddl,
    "corrected_swaps": f"{_UPLOAD_ROW_DDL}, {CRYPTO_SWAPS.ddl}",
    "hand_swaps": f"{_UPLOAD_ROW_DDL}, {CRYPTO_SWAPS.ddl}",
    "reviewed_ids": f"{_UPLOAD_ROW_DDL}, {INSPECTED_KEYS.ddl}",
    "legacy_sheet": _UPLOADED_TRADE_DDL,
    "legacy_trades": _UPLOADED_TRADE_DDL,
    **dict.fromkeys(("awesome", "binance", "yfinance", "ipea"), _QUOTE_DDL),
}
LANDED_TABLES = {
    kind: TableSpec(f"landed_{kind}", ddl) for kind, ddl in _RECORD_DDLS.items()
}

WAREHOUSE_TABLES = (
    PRICES,
    TRADES,
    LEGACY_TRADES,
    SERIES_DATES,
    POSITIONS,
    LEGACY_POSITIONS,
    POSITION_SNAPSHOT,
    INCOMES,
    SWAPS,
    FILL_SWAPS,
    EARNINGS,
    BRL_DEPOSITS,
    POSTED_DEPOSITS,
    WITHDRAWS,
    BALANCES,
    JOURNAL,
    REVIEWED_KEYS,
    REFRESH_STAGES,
    FILE_TRANSACTIONS,
    LEDGER_EVENTS,
    ARRIVED_TRADES,
    LIVE_POSITIONS,
    LIVE_PRICES,
    POSITION_VALUES,
    DAILY_EARNINGS,
    REVIEW_BACKLOG,
    *LANDED_TABLES.values(),
)

"""Operation names, validation and deduplication for the main exchange's ledger.

An entry is a signed balance change in one coin. An event groups a user's valid entries that share
a timestamp, to the second. The raw timestamp string is the event id.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from lastro.functions.parsing import day_of_time, number, present
from lastro.markets import BRL
from lastro.operators.keyed import lookup
from lastro.operators.validation import ValidationResult, with_pushdown_barrier
from lastro.schemas import EVENT_KEY

EXCHANGE = "binance"

# Operation names as they appear in the exchange's exports.
BUY = "Transaction Buy"
REVENUE = "Transaction Revenue"
SPEND = "Transaction Spend"
SOLD = "Transaction Sold"
FEE = "Transaction Fee"
CONVERT = "Binance Convert"
AIRDROP = "Airdrop Assets"
DEPOSIT = "Deposit"
WITHDRAW = "Withdraw"
SUBSCRIPTION = "Simple Earn Flexible Subscription"
STAKING_REWARD = "Staking Rewards"
SAVINGS_REWARDS = ("Simple Earn Flexible Interest", "Simple Earn Locked Rewards")
REVIEW_EXEMPT_OPERATIONS = (
    "Simple Earn Flexible Redemption",
    "Simple Earn Flexible Airdrop",
    "Staking Purchase",
)

RECEIVED_OPERATIONS = (BUY, REVENUE)
PAID_OPERATIONS = (SPEND, SOLD)
SWAP_OPERATIONS = (*RECEIVED_OPERATIONS, *PAID_OPERATIONS, FEE)
TRANSFER_OPERATIONS = (WITHDRAW, SUBSCRIPTION)
REWARD_OPERATIONS = (STAKING_REWARD, *SAVINGS_REWARDS)

# Entries in the same event are duplicates if they match on these columns.
CONTENT_COLUMNS = ("account", "operation", "coin", "coin_change", "remark")


@cache
def operation_is(*names: str) -> Column:
    return col("operation").isin(*names)


def is_fiat_deposit() -> Column:
    return operation_is(DEPOSIT) & (col("coin") == BRL)


def reward_source() -> Column:
    """Return the program that paid a reward entry."""
    staking = f"{EXCHANGE}_staking"
    savings = f"{EXCHANGE}_simple_earn"
    return when(operation_is(STAKING_REWARD), staking).otherwise(savings)


def parse_entries(raw: DataFrame) -> DataFrame:
    """Add `event_date`, the numeric `change` and a `reason` that is null for valid entries."""
    parsed = with_pushdown_barrier(
        raw,
        {
            "event_date": day_of_time(col("utc_time")),
            "change": number(col("coin_change")),
        },
    )
    rejection_reason = (
        when(col("event_date").isNull(), "bad_time")
        .when(present(col("account")).isNull(), "no_account")
        .when(present(col("coin")).isNull(), "no_coin")
        .when(col("change").isNull(), "bad_change")
    )
    return parsed.withColumn("reason", rejection_reason)


def split_entries(parsed: DataFrame) -> ValidationResult:
    """Split parsed entries into valid rows with typed values and rejected rows with raw values."""
    typed_columns = {
        "coin_change": col("change"),
        "operation": present(col("operation")),
        "remark": present(col("remark")),
    }
    valid = parsed.filter(col("reason").isNull()).withColumns(typed_columns)
    return ValidationResult(
        accepted=valid.withColumnRenamed("utc_time", "event_id").drop(
            "change", "reason"
        ),
        rejected=parsed.filter(col("reason").isNotNull()).drop("event_date", "change"),
    )


def validate_entries(raw: DataFrame) -> ValidationResult:
    return split_entries(parse_entries(raw))


def get_valid_entries(raw: DataFrame, *operations: str) -> DataFrame:
    """Return valid entries, with an optional `operations` filter pushed down to the scan."""
    return validate_entries(
        raw.filter(operation_is(*operations)) if operations else raw
    ).accepted


def deduplicate_overlapping_exports(entries: DataFrame) -> DataFrame:
    """Deduplicate entries across overlapping exports, adding a `dropped_copies` count.

    Identical entries within one export are legitimate, so each duplicate group keeps all its rows
    from the file with the most copies. Ties go to the file loaded first.
    """
    dedup_keys = [*EVENT_KEY, *CONTENT_COLUMNS]
    file_counts = entries.groupBy(*dedup_keys, "export_file").agg(
        count("*").alias("copies"), F.min("line_id").alias("first_line_id")
    )
    preferred_files = file_counts.groupBy(*dedup_keys).agg(
        min_by("export_file", struct(-col("copies"), "first_line_id")).alias(
            "kept_file"
        ),
        (F.sum("copies") - F.max("copies")).alias("dropped_copies"),
    )
    return (
        lookup(entries, preferred_files.filter(col("dropped_copies") > 0), dedup_keys)
        .filter(col("kept_file").isNull() | (col("kept_file") == col("export_file")))
        .drop("kept_file")
        .fillna(0, ["dropped_copies"])
    )

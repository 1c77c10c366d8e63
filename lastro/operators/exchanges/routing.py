"""Route ledger entries to buckets and build the manual review queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
    xxhash64,
)

from lastro.functions.amounts import negate_amount, total
from lastro.operators.exchanges import entries as ledger
from lastro.operators.exchanges.entries import CONTENT_COLUMNS, operation_is
from lastro.operators.keyed import get_distinct_keys, lookup, union_all
from lastro.schemas import EVENT_KEY
from lastro.session import run_in_parallel

SWAPS = "default_swaps"
CONVERTS = "converts"
REWARDS = "earn"
AIRDROPS = "airdrops"
DEPOSITS = "brl_deposits"
SUBSCRIPTIONS = "earn_subscription"
WITHDRAWS = "withdraws"
UNRESOLVED_SWAPS = "manual_input_swaps"
UNRESOLVED_CONVERTS = "manual_input_needed_converts"
UNCLAIMED = "remaining_records"

RESOLVED_BUCKETS = (
    SWAPS,
    CONVERTS,
    REWARDS,
    AIRDROPS,
    DEPOSITS,
    SUBSCRIPTIONS,
    WITHDRAWS,
)
REVIEW_BUCKETS = (UNRESOLVED_SWAPS, UNRESOLVED_CONVERTS, UNCLAIMED)
BUCKETS = (*RESOLVED_BUCKETS, *REVIEW_BUCKETS)

# Predicate on an event summary: at least one of the event's entries is in a resolved bucket.
_IS_RESOLVED = "(is_clean OR converts = 2 OR airdrops + rewards + transfers > 0 OR deposit IS NOT NULL)"
_IS_ANOMALOUS = "unclean OR unpaired OR unclaimed"


class CoverageError(RuntimeError):
    """Raised when the events in the buckets do not match the events in the ledger."""


def bucket_for_operation() -> Column:
    """Return the bucket for the entry's operation, or null if no rule matches."""
    return (
        when(operation_is(*ledger.SWAP_OPERATIONS), SWAPS)
        .when(operation_is(ledger.CONVERT), CONVERTS)
        .when(operation_is(*ledger.REWARD_OPERATIONS), REWARDS)
        .when(operation_is(ledger.AIRDROP), AIRDROPS)
        .when(ledger.is_fiat_deposit(), DEPOSITS)
        .when(operation_is(ledger.SUBSCRIPTION), SUBSCRIPTIONS)
        .when(operation_is(ledger.WITHDRAW), WITHDRAWS)
    )


def swap_operation_bit() -> Column:
    """Return a distinct bit flag for each swap operation, or null for other entries."""
    operations = enumerate(ledger.SWAP_OPERATIONS)
    return coalesce(
        *(when(operation_is(name), 1 << index) for index, name in operations)
    )


def count_unresolved_swap_legs(operation_bit: Column) -> Column:
    """Count an event's already deduplicated swap legs, or return 0 if they form a clean swap."""
    legs = count(operation_bit)
    return when(
        legs.between(2, 3) & (bit_count(bit_or(operation_bit)) == legs), 0
    ).otherwise(legs)


def count_unresolved_convert_legs(legs: Column) -> Column:
    """Return an event's conversion leg count, or 0 if the legs form a pair."""
    return when(legs != 2, legs).otherwise(0)


def route_entries(entries: DataFrame) -> DataFrame:
    """Add a `bucket` column to valid entries.

    The fallback bucket applies to whole events. An entry that matches no rule therefore gets a
    null bucket (and counts as lost) if another entry in its event does match.
    """
    return _with_bucket(lookup(entries, _find_anomalous_events(entries), EVENT_KEY))


def split_buckets(routed: DataFrame) -> dict[str, DataFrame]:
    """Split routed entries into one DataFrame per bucket."""
    return {bucket: routed.filter(col("bucket") == bucket) for bucket in BUCKETS}


def verify_coverage(routed: DataFrame) -> None:
    """Raise `CoverageError` if an event has entries but none of them is in a bucket.

    Only the few events with a null-bucket entry can fail, so the rest are not shuffled.
    """
    candidate_keys = get_distinct_keys(
        routed.filter(col("bucket").isNull()).select(*EVENT_KEY)
    )
    per_event = lookup(routed, candidate_keys, EVENT_KEY, "left_semi").groupBy(
        *EVENT_KEY
    )
    _raise_if_uncovered(
        per_event.agg(count("bucket").alias("claims")).filter("claims = 0")
    )


def verify_line_count(lines: int, routed: DataFrame, invalid: DataFrame) -> None:
    """Raise `CoverageError` unless the routed and invalid row counts add up to `lines`."""
    counts = run_in_parallel(routed.sparkSession, routed.count, invalid.count)
    if sum(counts) != lines:
        raise CoverageError(
            f"{sum(counts)} entries are accounted for, but the ledger has {lines}"
        )


def verify_review_coverage(summaries: DataFrame, cases: DataFrame) -> None:
    """Raise `CoverageError` if an event is neither resolved by a rule nor present in `cases`."""
    unresolved = summaries.filter(f"NOT {_IS_RESOLVED}")
    _raise_if_uncovered(
        unresolved.join(
            cases.select(*EVENT_KEY).distinct(), list(EVENT_KEY), "left_anti"
        )
    )


def review_cases(entries: DataFrame, summaries: DataFrame | None = None) -> DataFrame:
    """Return the unresolved subset of `route_entries` without routing the other entries.

    Pass precomputed event `summaries` to avoid an extra scan of the entries.
    """
    anomalous = (
        _find_anomalous_events(entries)
        if summaries is None
        else _find_anomalous_events_in_summaries(summaries)
    )
    routed = _with_bucket(lookup(entries, anomalous, EVENT_KEY, "inner"))
    return routed.filter(col("bucket").isin(*REVIEW_BUCKETS))


def deduplicate_review_entries(routed: DataFrame) -> DataFrame:
    """Deduplicate unresolved swap legs for review, keeping the lowest `line_id` of each."""
    non_swap_line_id = when(col("bucket") != UNRESOLVED_SWAPS, col("line_id"))
    columns = [*EVENT_KEY, "event_date", "bucket", *CONTENT_COLUMNS]
    deduplicated = routed.groupBy(*columns, non_swap_line_id).agg(
        F.min("line_id").alias("line_id")
    )
    return deduplicated.select("line_id", *columns)


def review_queue(routed: DataFrame, inspected: DataFrame) -> DataFrame:
    """Return the routed entries that need manual review, excluding already inspected events."""
    pending = routed.filter(col("bucket").isin(*REVIEW_BUCKETS) & is_reviewable())
    return deduplicate_review_entries(_exclude_inspected(pending, inspected))


def is_reviewable() -> Column:
    """Return false for transfers to and from savings products, which do not affect net worth."""
    return ~operation_is(*ledger.REVIEW_EXEMPT_OPERATIONS).eqNullSafe(True)


def propose_split_fill_swaps(routed: DataFrame, inspected: DataFrame) -> DataFrame:
    """Propose a swap for each open review case whose legs are partial fills of one order."""
    sides = {
        "received": operation_is(*ledger.RECEIVED_OPERATIONS),
        "paid_taxes": operation_is(ledger.FEE),
        "paid": operation_is(*ledger.PAID_OPERATIONS),
    }
    sums = {
        side: total(when(is_leg, col("coin_change"))) for side, is_leg in sides.items()
    }
    coins = {side: when(is_leg, col("coin")) for side, is_leg in sides.items()}
    min_coins, max_coins = (array(*map(agg, coins.values())) for agg in (F.min, F.max))

    legs = _exclude_inspected(
        routed.filter(col("bucket") == UNRESOLVED_SWAPS), inspected
    )
    orders = legs.groupBy(*EVENT_KEY).agg(
        F.min("event_date").alias("swap_date"),
        sums["received"].alias("received_amount"),
        negate_amount(sums["paid_taxes"]).alias("paid_taxes_amount"),
        negate_amount(sums["paid"]).alias("paid_amount"),
        *(F.min(coin).alias(f"{side}_currency") for side, coin in coins.items()),
        lit(ledger.EXCHANGE).alias("exchange_name"),
        count("*").alias("legs"),
        (min_coins == max_coins).alias("one_coin_per_side"),
    )
    two_sided = orders.dropna(subset=["received_currency", "paid_currency"])
    return two_sided.filter("one_coin_per_side").drop("one_coin_per_side")


def compute_coverage_by_file(routed: DataFrame, invalid: DataFrame) -> DataFrame:
    """Count the invalid, resolved, review and lost entries in each export file."""
    file_key = ("user_id", "export_file")
    lines = union_all(
        [routed.select(*file_key, "event_id", "bucket"), invalid.select(*file_key)]
    )
    bucket = col("bucket")
    is_valid = col("event_id").isNotNull()
    return lines.groupBy(*file_key).agg(
        count("*").alias("entries"),
        count_if(~is_valid).alias("invalid_entries"),
        count_if(bucket.isin(*RESOLVED_BUCKETS)).alias("resolved_entries"),
        count_if(bucket.isin(*REVIEW_BUCKETS)).alias("review_entries"),
        count_if(is_valid & bucket.isNull()).alias("lost_entries"),
        count_distinct("event_id").alias("event_count"),
    )


def _find_anomalous_events(entries: DataFrame) -> DataFrame:
    """Find the few events with an unclean swap, an unpaired conversion or no matching rule."""
    # Legs with the same operation are duplicates if their content hashes all match.
    digest, bit = col("digest"), col("bit")
    digests = [when(operation_is(name), digest) for name in ledger.SWAP_OPERATIONS]
    legs_differ = greatest(
        *(F.min(column) != F.max(column) for column in digests), lit(False)
    )
    operation_count = coalesce(bit_count(bit_or(bit)), lit(0))
    convert_legs = count_if(operation_is(ledger.CONVERT))
    annotated = entries.withColumn("bit", swap_operation_bit())
    annotated = annotated.withColumn(
        "digest", when(bit.isNotNull(), xxhash64(*CONTENT_COLUMNS))
    )
    events = annotated.groupBy(*EVENT_KEY).agg(
        (legs_differ | ~operation_count.isin(0, 2, 3)).alias("unclean"),
        (count_unresolved_convert_legs(convert_legs) > 0).alias("unpaired"),
        (count(bucket_for_operation()) == 0).alias("unclaimed"),
    )
    return events.filter(_IS_ANOMALOUS)


def _find_anomalous_events_in_summaries(summaries: DataFrame) -> DataFrame:
    """Compute the result of `_find_anomalous_events` from event summaries."""
    unclean = "(has_swap_legs AND NOT is_clean)"
    unpaired = "converts NOT IN (0, 2)"
    flags = summaries.selectExpr(
        *EVENT_KEY,
        f"{unclean} AS unclean",
        f"{unpaired} AS unpaired",
        f"NOT ({unclean} OR {unpaired} OR {_IS_RESOLVED}) AS unclaimed",
    )
    return flags.filter(_IS_ANOMALOUS)


def _raise_if_uncovered(uncovered: DataFrame) -> None:
    if examples := uncovered.select(*EVENT_KEY).take(5):
        events = ", ".join(f"{row.event_id} of user {row.user_id}" for row in examples)
        raise CoverageError(
            f"The ledger and its buckets differ in events such as {events}"
        )


def _with_bucket(flagged: DataFrame) -> DataFrame:
    default_bucket = col("bucket")
    bucket = (
        when((default_bucket == SWAPS) & col("unclean"), UNRESOLVED_SWAPS)
        .when((default_bucket == CONVERTS) & col("unpaired"), UNRESOLVED_CONVERTS)
        .when(col("unclaimed"), UNCLAIMED)
        .otherwise(default_bucket)
    )
    routed = flagged.withColumn("bucket", bucket_for_operation())
    return routed.withColumn("bucket", bucket).drop("unclean", "unpaired", "unclaimed")


def _exclude_inspected(entries: DataFrame, inspected: DataFrame) -> DataFrame:
    return lookup(
        entries, inspected.select(*EVENT_KEY).distinct(), EVENT_KEY, "left_anti"
    )

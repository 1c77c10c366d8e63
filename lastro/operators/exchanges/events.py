"""From ledger entries to swaps, earnings and deposits.

`summarize_events` reduces an event of any size to one fixed-size row using only mergeable
aggregates. Several tasks can therefore share one event, and `merge_summaries` can add late legs to
an event without its earlier entries. Everything else here is a projection of that row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sha2,
    signum,
    struct,
    when,
    xxhash64,
)

from lastro.functions.amounts import negate_amount, zero_if_null
from lastro.operators.exchanges import entries as ledger
from lastro.operators.exchanges.entries import CONTENT_COLUMNS, operation_is
from lastro.operators.keyed import keep_last_per_key, union_all
from lastro.operators.sizing import WorkloadEstimate, is_in_large_group
from lastro.schemas import EVENT_KEY, SWAP_COLUMNS

# The operations from which a stored swap can come.
SWAP_SOURCE_OPERATIONS = (*ledger.SWAP_OPERATIONS, ledger.CONVERT, ledger.AIRDROP)

_LEG_COLUMNS = {
    ledger.BUY: "buy",
    ledger.REVENUE: "revenue",
    ledger.SPEND: "spend",
    ledger.SOLD: "sold",
    ledger.FEE: "fee",
}

# A summary counts some kinds of entry and keeps one of each, beside the line that it came from.
_COUNT_COLUMNS = ("converts", "airdrops", "rewards", "transfers")
_MIN_MAX_AGGREGATES = {
    "first_convert": "min",
    **dict.fromkeys(("last_convert", "airdrop", "reward", "deposit"), "max"),
}

# A large event is cut into this many parts for each task, so that hashing deals them out evenly.
_PARTS_PER_TASK = 16


def summarize_events(
    entries: DataFrame,
    only: Sequence[str] = (),
    earlier: DataFrame | None = None,
    by_range: bool = False,
) -> DataFrame:
    """One row per event of the valid `entries`, or of those with the operations in `only`.

    `is_clean` says that the event has two or three distinct swap legs, all of different
    operations. Each swap operation then has at most one leg, in any number of copies.

    Summaries of the events' `earlier` entries are counted in. A job that runs now sizes the tasks,
    which get their events by hash or `by_range`. Entries are shuffled and sorted before they are
    widened into summaries. An event that outgrows a task is first summarised in parts, which
    then take the place of its entries; all other events are shuffled only once.
    """
    chosen = entries.filter(operation_is(*only)) if only else entries
    tasks, large = WorkloadEstimate.of(chosen, EVENT_KEY, ["line_id"])
    rows = chosen.select(*EVENT_KEY, "event_date", "line_id", *CONTENT_COLUMNS)
    summary = _entry_summary_columns()
    if large is not None:
        is_large = is_in_large_group(large)
        rows, parts = rows.filter(~is_large), _build_partial_summaries(
            rows.filter(is_large), tasks
        )
        earlier = parts if earlier is None else union_all([earlier, parts])
    if earlier is not None:
        packed = earlier.select(
            *EVENT_KEY, "event_date", struct(*summary).alias("earlier")
        )
        rows = union_all([rows, packed])
        is_entry = col("earlier").isNull()
        summary = {
            name: when(is_entry, value).otherwise(col("earlier")[name])
            for name, value in summary.items()
        }
    dealt = (rows.repartitionByRange if by_range else rows.repartition)(
        tasks, *EVENT_KEY
    )
    widened = [
        *EVENT_KEY,
        "event_date",
        *(value.alias(name) for name, value in summary.items()),
    ]
    return merge_summaries(dealt.sortWithinPartitions(*EVENT_KEY).select(*widened))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per event, from any number that each cover different entries of it."""
    return summaries.groupBy(*EVENT_KEY).agg(*_event_aggregates())


def build_account_swaps(events: DataFrame) -> DataFrame:
    """One swap per clean event and account. A side without a leg in that account is null."""
    accounts = explode(array_distinct(array(*_account_columns(ledger.SWAP_OPERATIONS))))
    per_account = (
        events.filter("is_clean")
        .withColumn("account", accounts)
        .dropna(subset="account")
    )
    return per_account.withColumns(_trade_sides()).select(
        *EVENT_KEY, "account", *_swap_value_columns()
    )


def incomplete_swaps(events: DataFrame) -> DataFrame:
    """The swaps that lack a received or paid side and so cannot be stored, with a `reason`."""
    reason = when(col("received_amount").isNull(), "no_received_side")
    reason = reason.when(col("paid_amount").isNull(), "no_paid_side")
    return (
        build_account_swaps(events)
        .withColumn("reason", reason)
        .dropna(subset=["reason"])
    )


def build_convert_swaps(events: DataFrame) -> DataFrame:
    """One swap per event with exactly two conversion legs."""
    paired = events.filter(col("converts") == 2)
    return paired.withColumns(_convert_sides()).select(
        *EVENT_KEY, *_swap_value_columns()
    )


def build_airdrop_swaps(entries: DataFrame) -> DataFrame:
    """Every airdrop entry as a swap in which nothing is paid."""
    sides = _airdrop_sides(_movement_struct(col("coin"), col("coin_change")))
    received = entries.filter(operation_is(ledger.AIRDROP))
    return received.withColumns(sides).select(
        "line_id", *EVENT_KEY, *_swap_value_columns()
    )


def select_swaps_by_priority(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every event's strongest swap: an airdrop beats a conversion, which beats a trade.

    `candidates` counts what competed. An event without any stays, with a null `swap_kind`. The
    summary's columns named in `keep` come along.
    """
    # A clean event has at most three legs, so at most one account has both sides.
    payers = _account_columns(ledger.PAID_OPERATIONS)
    two_sided = (
        when(a.isin(payers), a) for a in _account_columns(ledger.RECEIVED_OPERATIONS)
    )
    traded = events.withColumn("account", when(col("is_clean"), coalesce(*two_sided)))

    has_airdrop = col("airdrops") > 0
    has_convert = col("converts") == 2
    has_trade = col("account").isNotNull()
    airdrop = _airdrop_sides(col("airdrop"))
    convert = _convert_sides()
    sides = {
        side: when(has_airdrop, airdrop[side])
        .when(has_convert, convert[side])
        .otherwise(trade)
        for side, trade in _trade_sides().items()
    }
    kind = (
        when(has_airdrop, "airdrop")
        .when(has_convert, "convert")
        .when(has_trade, "swap")
    )
    candidates = col("airdrops") + has_convert.cast("long") + has_trade.cast("long")
    return traded.withColumns(sides).select(
        *EVENT_KEY,
        *_swap_value_columns(),
        kind.alias("swap_kind"),
        candidates.alias("candidates"),
        *keep,
    )


def unified_swaps(events: DataFrame) -> DataFrame:
    """The one swap that is stored for each event that has any."""
    return select_swaps_by_priority(events).filter(col("candidates") > 0)


def extract_earnings(events: DataFrame) -> DataFrame:
    """Each event's last reward. The table's key is the second, so it `overwritten` the others."""
    return events.filter(col("rewards") > 0).select(
        *EVENT_KEY,
        col("event_date").alias("earning_date"),
        col("reward.coin").alias("currency"),
        "reward.source",
        col("reward.amount").alias("earning_amount"),
        (col("rewards") - 1).alias("overwritten"),
    )


def keyed_earnings(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """The last reward of each `key`, with its `line_id` and the number it has `overwritten`."""
    rewards = entries.filter(operation_is(*ledger.REWARD_OPERATIONS)).select(
        "line_id",
        *EVENT_KEY,
        col("event_date").alias("earning_date"),
        col("coin").alias("currency"),
        ledger.reward_source().alias("source"),
        col("coin_change").alias("earning_amount"),
    )
    per_key = rewards.groupBy(*key).agg(
        max_by(struct(*rewards.columns), "line_id").alias("last"),
        (count("*") - 1).alias("overwritten"),
    )
    return per_key.select("last.*", "overwritten")


def keyed_deposits(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """The last BRL deposit of each `key`, with its `line_id`."""
    deposits = entries.filter(ledger.is_fiat_deposit()).withColumnRenamed(
        "coin_change", "deposit"
    )
    return keep_last_per_key(
        extract_fiat_deposits(deposits, keep=["line_id"]), key, ["line_id"]
    )


def keyed_swaps(entries: DataFrame, events: DataFrame, key: Sequence[str]) -> DataFrame:
    """The strongest swap of each `key`, ranked as in `best_swaps`, and then the latest."""
    trades = build_account_swaps(events).dropna(
        subset=["received_amount", "paid_amount"]
    )
    kinds = enumerate(
        [trades, build_convert_swaps(events), build_airdrop_swaps(entries)]
    )
    ranked = union_all(swaps.withColumn("rank", lit(rank)) for rank, swaps in kinds)
    return keep_last_per_key(ranked, key, ["rank", *EVENT_KEY, "line_id"]).select(
        *SWAP_COLUMNS
    )


def extract_fiat_deposits(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each event's last BRL deposit. The columns named in `keep` come along."""
    return events.dropna(subset=["deposit"]).select(
        *EVENT_KEY,
        col("event_date").alias("deposit_date"),
        col("deposit").alias("value_brl"),
        lit(ledger.EXCHANGE).alias("exchange_name"),
        *keep,
    )


def entries_to_swaps(entries: DataFrame) -> DataFrame:
    """The stored columns of `unified_swaps`, straight from valid entries."""
    return unified_swaps(summarize_events(entries, only=SWAP_SOURCE_OPERATIONS)).select(
        *SWAP_COLUMNS
    )


def entries_to_earnings(entries: DataFrame) -> DataFrame:
    """`earnings`, straight from valid entries."""
    return extract_earnings(summarize_events(entries, only=ledger.REWARD_OPERATIONS))


def entries_to_deposits(entries: DataFrame) -> DataFrame:
    """`fiat_deposits`, straight from valid entries."""
    return extract_fiat_deposits(summarize_events(entries, only=[ledger.DEPOSIT]))


def _build_partial_summaries(entries: DataFrame, tasks: int) -> DataFrame:
    """Several summaries per event, each of a share of its entries that fits a task."""
    keys = (*EVENT_KEY, "part")
    parted = entries.withColumn(
        "part", pmod(xxhash64("line_id"), tasks * _PARTS_PER_TASK)
    )
    dealt = parted.repartition(tasks, *keys).sortWithinPartitions(*keys)
    summary = (value.alias(name) for name, value in _entry_summary_columns().items())
    widened = dealt.select(*keys, "event_date", *summary)
    return widened.groupBy(*keys).agg(*_event_aggregates()).drop("part")


@cache
def _entry_summary_columns() -> dict[str, Column]:
    # A digest stands in for the remark, so that a long one does not bloat the summary.
    content = struct(
        "account", "coin", "coin_change", sha2("remark", 256).alias("remark")
    )
    movement = _movement_struct(col("coin"), col("coin_change"))
    legs = {leg: operation_is(operation) for operation, leg in _LEG_COLUMNS.items()}
    counted = {
        **{f"{leg}_copies": is_leg for leg, is_leg in legs.items()},
        "converts": operation_is(ledger.CONVERT),
        "airdrops": operation_is(ledger.AIRDROP),
        "rewards": operation_is(*ledger.REWARD_OPERATIONS),
        "transfers": operation_is(*ledger.TRANSFER_OPERATIONS),
    }
    picked = {
        "first_convert": (counted["converts"], movement),
        "last_convert": (counted["converts"], movement),
        "airdrop": (counted["airdrops"], movement),
        "reward": (
            counted["rewards"],
            movement.withField("source", ledger.reward_source()),
        ),
        "deposit": (ledger.is_fiat_deposit(), col("coin_change")),
    }
    line = col("line_id")
    return {
        "legs_agree": lit(True),
        **{leg: when(is_leg, content) for leg, is_leg in legs.items()},
        **{name: when(is_kind, 1).otherwise(0) for name, is_kind in counted.items()},
        **{name: when(is_kind, value) for name, (is_kind, value) in picked.items()},
        **{
            f"{name}_line": when(is_kind, line) for name, (is_kind, _) in picked.items()
        },
    }


@cache
def _event_aggregates() -> list[Column]:
    legs = _LEG_COLUMNS.values()
    are_copies = (F.min(leg).eqNullSafe(F.max(leg)) for leg in legs)
    agree = reduce(and_, are_copies, bool_and("legs_agree"))
    operations = reduce(add, (signum(F.sum(f"{leg}_copies")) for leg in legs))
    return [
        F.min("event_date").alias("event_date"),
        *(F.min(leg).alias(leg) for leg in legs),
        *(
            F.sum(name).alias(name)
            for name in (*(f"{leg}_copies" for leg in legs), *_COUNT_COLUMNS)
        ),
        agree.alias("legs_agree"),
        (operations > 0).alias("has_swap_legs"),
        (agree & operations.between(2, 3)).alias("is_clean"),
        *(
            expr(f"{end}_by({name}, {name}_line) AS {name}")
            for name, end in _MIN_MAX_AGGREGATES.items()
        ),
        *(
            expr(f"{end}({name}_line) AS {name}_line")
            for name, end in _MIN_MAX_AGGREGATES.items()
        ),
    ]


def _movement_struct(coin: Column, amount: Column) -> Column:
    return struct(coin.alias("coin"), amount.alias("amount"))


def _empty_movement() -> Column:
    return _movement_struct(lit(None).cast("string"), lit(0.0))


def _account_columns(operations: Sequence[str]) -> list[Column]:
    return [col(f"{_LEG_COLUMNS[operation]}.account") for operation in operations]


def _trade_sides() -> dict[str, Column]:
    """The movements of the swap legs in the row's `account`, with all their copies counted."""

    def leg(operation: str) -> Column:
        name = _LEG_COLUMNS[operation]
        amount = col(f"{name}.coin_change") * col(f"{name}_copies")
        is_here = col(f"{name}.account") == col("account")
        return when(is_here, _movement_struct(col(f"{name}.coin"), amount))

    return {
        "received": coalesce(*map(leg, ledger.RECEIVED_OPERATIONS)),
        "paid": coalesce(*map(leg, ledger.PAID_OPERATIONS)),
        "charged": leg(ledger.FEE),
    }


def _convert_sides() -> dict[str, Column]:
    """The first leg's sign decides its role; the second leg fills whatever role is left."""
    first = col("first_convert")
    second = col("last_convert")
    return {
        "received": when(first["amount"] > 0, first).otherwise(second),
        "paid": when(first["amount"] < 0, first).otherwise(second),
        "charged": _empty_movement(),
    }


def _airdrop_sides(received: Column) -> dict[str, Column]:
    return {
        "received": received,
        "paid": _empty_movement(),
        "charged": _empty_movement(),
    }


def _swap_value_columns() -> list[Column]:
    """A swap's columns from its signed movements `received`, `paid` and `charged`."""
    return [
        col("event_date").alias("swap_date"),
        col("received.amount").alias("received_amount"),
        zero_if_null(negate_amount(col("charged.amount"))).alias("paid_taxes_amount"),
        negate_amount(col("paid.amount")).alias("paid_amount"),
        col("received.coin").alias("received_currency"),
        col("charged.coin").alias("paid_taxes_currency"),
        col("paid.coin").alias("paid_currency"),
        lit(ledger.EXCHANGE).alias("exchange_name"),
    ]

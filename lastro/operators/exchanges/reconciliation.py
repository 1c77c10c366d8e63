"""Reconcile the raw ledger against derived tables and withdrawal exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, spark_partition_id, struct, when

from lastro.functions.amounts import FixedPointAmount, negate_amount, zero_if_null
from lastro.functions.parsing import epoch_seconds, with_century
from lastro.operators.exchanges import entries as ledger
from lastro.operators.exchanges.events import summarize_events
from lastro.operators.keyed import lookup, union_all
from lastro.operators.sizing import WorkloadEstimate, is_in_large_group
from lastro.operators.timeline import lookup_nearest_in_time
from lastro.operators.wallet.balances import HOLDING_KEY, get_recorded_movements
from lastro.session import checkpoint_all


def reconcile_coins(entries: DataFrame) -> DataFrame:
    """Compare the totals of valid entries with the recorded movements, per user and coin.

    Triggers small Spark jobs to scale the partition count with the number of users and coins.
    """
    change = col("coin_change")
    is_transfer = ledger.operation_is(*ledger.TRANSFER_OPERATIONS)
    raw = entries.select(
        "user_id",
        "coin",
        change.alias("ledger"),
        when(is_transfer, change).alias("transfer"),
    )
    recorded = get_recorded_movements(summarize_events(entries))
    movements = union_all([raw, recorded.withColumnRenamed("change", "recorded")])

    amounts = {
        f"{name}_total": FixedPointAmount.of(name)
        for name in ("ledger", "recorded", "transfer")
    }
    non_transfer_amount = when(col("transfer").isNull(), col("ledger"))
    amounts["unexplained"] = FixedPointAmount.of(
        coalesce(-col("recorded"), non_transfer_amount)
    )
    return _sum_by_holding(
        movements, amounts, WorkloadEstimate.of(entries, HOLDING_KEY, ["line_id"])
    )


def _sum_by_holding(
    rows: DataFrame, amounts: Mapping[str, FixedPointAmount], workload: WorkloadEstimate
) -> DataFrame:
    """Compute exact sums of `amounts` per user and coin, defaulting to 0 if all values are null.

    Rows are repartitioned before aggregation; otherwise each task would buffer sums for every
    holding in its input split. Large holdings are first pre-aggregated per input partition.
    """
    num_partitions, large_groups = workload
    if large_groups is not None:
        keys = (*HOLDING_KEY, "part")
        salted = rows.withColumn(
            "part", when(is_in_large_group(large_groups), spark_partition_id())
        )
        subtotals = (
            struct(F.sum(whole).alias("whole"), F.sum(ticks).alias("ticks")).alias(name)
            for name, (whole, ticks, _) in amounts.items()
        )
        rows = salted.repartition(num_partitions, *keys).groupBy(*keys).agg(*subtotals)
        amounts = {
            name: FixedPointAmount(
                col(name)["whole"], col(name)["ticks"], amount.decimals
            )
            for name, amount in amounts.items()
        }
    totals = (
        zero_if_null(
            FixedPointAmount(F.sum(whole), F.sum(ticks), decimals).value
        ).alias(name)
        for name, (whole, ticks, decimals) in amounts.items()
    )
    return (
        rows.repartition(num_partitions, *HOLDING_KEY)
        .groupBy(*HOLDING_KEY)
        .agg(*totals)
    )


def reconcile_withdrawals(
    entries: DataFrame, withdrawals: DataFrame, tolerance_seconds: int = 600
) -> DataFrame:
    """Match each withdrawal entry to the nearest-in-time exported withdrawal of the same coin.

    Multiple entries may match the same withdrawal. Unmatched rows from both sides are included;
    `status` distinguishes the cases.
    """
    join_keys = ["user_id", "coin"]
    debits = entries.filter(ledger.operation_is(ledger.WITHDRAW)).select(
        *join_keys,
        "line_id",
        epoch_seconds(col("event_id")).alias("second"),
        negate_amount(col("coin_change")).alias("ledger_amount"),
    )
    exported = withdrawals.select(
        "user_id",
        col("currency_amount").alias("coin"),
        epoch_seconds(with_century(col("event_id"))).alias("second"),
        col("event_id").alias("withdrawal_id"),
        (col("amount") + col("tax")).alias("export_amount"),
    )
    debits, exported = checkpoint_all(debits, exported)
    matches = lookup_nearest_in_time(
        debits, exported, join_keys, "second", tolerance_seconds
    )
    withdrawal_key = ["user_id", "withdrawal_id"]
    unmatched = exported.join(
        matches.select(*withdrawal_key), withdrawal_key, "left_anti"
    )

    status = (
        when(col("line_id").isNull(), "not_in_ledger")
        .when(col("withdrawal_id").isNull(), "not_in_export")
        .when(
            FixedPointAmount.of("ledger_amount").value
            == FixedPointAmount.of("export_amount").value,
            "matched",
        )
        .otherwise("amount_differs")
    )
    return union_all(
        [lookup(debits, matches, [*join_keys, "second"]), unmatched]
    ).select(
        "user_id",
        "line_id",
        "withdrawal_id",
        "coin",
        "ledger_amount",
        "export_amount",
        status.alias("status"),
    )

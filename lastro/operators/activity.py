"""Activity metrics across all users, computed with bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    year,
)

TRADE_SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A sketch keeps 2**14 hashes: it is exact up to that many users, with 0.8% standard error beyond.
_LOG2_SKETCH_SIZE = 14


def compute_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate absolute trade value quantiles per year and ticker; a null ticker means all."""
    sizes = trades.filter(col("quantity") != 0).select(
        year("trade_date").alias("trade_year"),
        "ticker",
        F.abs(col("price") * col("quantity")).alias("size"),
    )
    quantiles = approx_percentile(
        "size", list(TRADE_SIZE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    groups = sizes.groupingSets(
        [["trade_year", "ticker"], ["trade_year"]], "trade_year", "ticker"
    )
    return groups.agg(
        count("*").alias("trades"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(TRADE_SIZE_QUANTILES)
        ),
    )


def active_users(entries: DataFrame) -> DataFrame:
    """Count entries and distinct users per coin and month; a null coin or month marks a total.

    One theta sketch is built per coin and month, and totals are estimated from their union.
    """
    monthly_sketches = entries.groupBy(
        "coin", trunc("event_date", "month").alias("month_start")
    ).agg(
        count("*").alias("entries"),
        theta_sketch_agg("user_id", _LOG2_SKETCH_SIZE).alias("users"),
    )
    distinct_users = theta_sketch_estimate(theta_union_agg("users", _LOG2_SKETCH_SIZE))
    return monthly_sketches.cube("coin", "month_start").agg(
        F.sum("entries").alias("entries"), distinct_users.alias("active_users")
    )

"""Currency conversion for prices. Rates are never inverted, and USDT is treated as USD."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lastro.markets import BRL, USD, USDT
from lastro.operators.keyed import keep_first_per_key, lookup, union_all
from lastro.operators.quotes.prices import is_series, latest_value, get_market_prices
from lastro.operators.timeline import asof_join
from lastro.schemas import SERIES_KEY
from lastro.session import checkpointed


def convert_prices(quotations: DataFrame, target: str = BRL) -> DataFrame:
    """Convert valid prices to `target` using the latest exchange rate as of each quote date."""
    prices = get_market_prices(quotations)
    currency = col("currency")
    target_prices = prices.filter(currency == target)
    rates = target_prices.select(
        col("asset").alias("via"),
        col("quote_date").alias("rate_date"),
        col("quote_value").alias("rate"),
    )
    foreign_prices = prices.filter(currency != target).withColumn(
        "via", when(currency == USDT, USD).otherwise(currency)
    )
    with_rates = union_all(
        [
            target_prices.withColumns(
                {"rate_date": col("quote_date"), "rate": lit(1.0)}
            ),
            asof_join(foreign_prices, rates, ["via"], "quote_date", "rate_date").drop(
                "via"
            ),
        ]
    )
    return with_rates.withColumn(
        f"value_{target.lower()}", col("quote_value") * col("rate")
    )


def find_cross_rate_paths(
    quotations: DataFrame, as_of: date, target: str = BRL
) -> DataFrame:
    """Return each asset's latest price in `target`, using the shortest conversion path.

    Runs a breadth-first search from `target`. Each iteration joins unpriced assets to the frontier
    on their quote currency and checkpoints the result. The search stops when no new assets are
    reached, so it terminates even with cycles. Unreachable assets have null values.
    """
    edges = checkpointed(
        _build_rate_edges(quotations, as_of).filter(col("asset") != target)
    )
    direct_edges = edges.filter(col("next_currency") == target)
    frontier = priced = direct_edges.withColumn("hops", lit(1))
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        frontier_rates = frontier.select(
            col("asset").alias("next_currency"), col("value").alias("rate")
        )
        unpriced = edges.join(priced.select("asset"), "asset", "left_anti")
        paths = lookup(unpriced, frontier_rates, ["next_currency"], "inner").select(
            "asset",
            "next_currency",
            (col("value") * col("rate")).alias("value"),
            lit(hops).alias("hops"),
        )
        priced = checkpointed(
            priced.unionByName(keep_first_per_key(paths, ["asset"], ["next_currency"]))
        )
        frontier = priced.filter(col("hops") == hops)

    value = col("value").alias(f"value_{target.lower()}")
    assets = edges.select("asset").distinct()
    return assets.join(priced, "asset", "left").select(
        "asset", "hops", "next_currency", value
    )


def _build_rate_edges(quotations: DataFrame, as_of: date) -> DataFrame:
    market_prices = get_market_prices(quotations, as_of).filter(~is_series(USDT, USD))
    latest_prices = market_prices.groupBy(*SERIES_KEY).agg(latest_value())
    usdt_peg = quotations.sparkSession.range(1, numPartitions=1).select(
        *map(lit, (USDT, USD, 1.0))
    )
    return latest_prices.union(usdt_peg).toDF("asset", "next_currency", "value")

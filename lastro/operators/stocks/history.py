"""Merge overlapping sources into a single deduplicated trade history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, struct

from lastro.operators.keyed import union_all
from lastro.operators.ordered import with_global_row_number
from lastro.schemas import TRADE_KEY
from lastro.session import saved

STORED = "stored"

_VALUE_COLUMNS = ("taxes", "processed_at")


def merge_trade_history(
    stored: DataFrame, other_sources: Mapping[str, tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Deduplicate trades by key across sources, adding `origin` and a `dropped_copies` count.

    `other_sources` maps each origin to its trades and sort columns, in descending priority. The
    `stored` trades have the highest priority. For each key, the last row from the highest-priority
    source containing it is kept. Stored trades keep their `trade_seq`. The rest are numbered after
    them in source priority order, which also determines their order within a day.
    """
    sources = {STORED: (stored, ["trade_seq"]), **other_sources}
    combined = union_all(
        trades.withColumn("quantity", col("quantity").cast("double")).select(
            *TRADE_KEY,
            lit(-rank).alias("strength"),
            array(*order_cols).cast("array<long>").alias("place"),
            *_VALUE_COLUMNS,
        )
        for rank, (trades, order_cols) in enumerate(sources.values())
    )
    per_key = combined.groupBy(*TRADE_KEY).agg(
        F.max(struct("strength", "place", *_VALUE_COLUMNS)).alias("winner"),
        (count("*") - 1).alias("dropped_copies"),
    )
    flatten_exprs = ("winner.*", "-winner.strength AS rank")
    deduplicated = saved(
        per_key.selectExpr(*TRADE_KEY, "dropped_copies", *flatten_exprs), ["rank"]
    )

    existing = deduplicated.filter("rank = 0").withColumn("trade_seq", col("place")[0])
    last_seq = existing.agg(F.max("trade_seq")).first()[0] or 0
    added = with_global_row_number(
        deduplicated.filter("rank > 0"), ["rank", "place"], "trade_seq"
    )
    history = existing.unionByName(
        added.withColumn("trade_seq", col("trade_seq") + last_seq)
    )
    origin = get(lit(list(sources)), "rank").alias("origin")
    return history.select(
        "trade_seq", *TRADE_KEY, *_VALUE_COLUMNS, origin, "dropped_copies"
    )

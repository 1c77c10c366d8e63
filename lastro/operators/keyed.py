"""Deduplication, join and aggregation helpers that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, expr, lit, octet_length

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_CELL = 24
_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by a unique `order`. Each task shuffles at most one row per key."""
    return _deduplicate_by_key(rows, keys, order, "max_by")


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by a unique `order`."""
    return _deduplicate_by_key(rows, keys, order, "min_by")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_name: str
) -> DataFrame:
    value_columns = {name: dtype for name, dtype in rows.dtypes if name not in keys}
    if len(order) == 1 and set(value_columns.values()) <= _FIXED_WIDTH_TYPES:
        # With no struct in the buffer, Spark uses a hash aggregate instead of a sort aggregate.
        aggregates = (
            expr(f"{agg_name}({name}, {order[0]}) AS {name}") for name in value_columns
        )
        return rows.groupBy(*keys).agg(*aggregates).select(*rows.columns)
    row = expr(
        f"{agg_name}(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS _picked"
    )
    columns = (name if name in keys else f"_picked.{name}" for name in rows.columns)
    return rows.groupBy(*keys).agg(row).selectExpr(*columns)


def merge_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Upsert `dfs` in order, taking each key's entire row from the last input that contains it."""
    if len(dfs) == 1:
        return dfs[0]
    unioned = union_all(df.withColumn("_layer", lit(n)) for n, df in enumerate(dfs))
    # Keys are unique within each input, so sorting for a map-side aggregation gains nothing.
    return keep_last_per_key(unioned.repartition(*keys), keys, ["_layer"]).drop(
        "_layer"
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes when broadcast."""
    return octet_length(concat_ws("", *rows.columns)) + _BYTES_PER_CELL * len(
        rows.columns
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether `rows` is small enough to broadcast. Triggers one Spark job."""
    return (
        rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def get_distinct_keys(keys: DataFrame) -> DataFrame:
    """Return the distinct rows of `keys`, with a broadcast hint if they are small enough."""
    distinct = keys.distinct()
    return broadcast(distinct) if fits_broadcast(distinct) else distinct


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a lookup table with one row per key.

    Adaptive query execution can split a skewed key only if both sides read directly from their own
    shuffle. A table just aggregated by the join keys would skip that shuffle in a plain equi-join.
    Null-safe equality hashes differently, which preserves the shuffle. Null keys match each other.
    Spark still broadcasts the table when its size is below the broadcast threshold.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Join per-group aggregates back to `rows` without moving a whole group into one task."""
    per_group = rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in totals.items())
    )
    return lookup(rows, per_group, keys)

"""As-of joins, nearest-in-time lookups and forward filling.

Windows operate on one row per key and point in time, never on the fact rows. Window partition size
is therefore bounded by the time range, regardless of how many fact rows share a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    floor,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lastro.functions.amounts import FixedPointAmount
from lastro.functions.parsing import SECONDS_PER_DAY
from lastro.operators.keyed import lookup, union_all


def lookup_as_of(
    probes: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    series_date_col: str,
    forward: bool = False,
) -> DataFrame:
    """Find the latest series row on or before each distinct key and `date_col` in `probes`.

    If `forward` is set, find the earliest row on or after the date instead. `series` must have at
    most one row per key and `series_date_col`. Unmatched probes are dropped.
    """
    values = struct(*(name for name in series.columns if name not in keys))
    series_rows = series.select(
        *keys, col(series_date_col).alias(date_col), values.alias("_found")
    )
    probe_keys = probes.select(*keys, date_col).dropna().distinct()
    matched_row = _last_series_row(keys, desc(date_col) if forward else asc(date_col))
    return (
        union_all([series_rows, probe_keys])
        .select(
            *keys,
            date_col,
            col("_found").isNull().alias("_is_probe"),
            matched_row.alias("_found"),
        )
        .filter(col("_is_probe") & col("_found").isNotNull())
        .select(*keys, date_col, "_found.*")
    )


def asof_join(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Left join each row to the latest series row on or before its `date_col`."""
    return lookup(
        df, lookup_as_of(df, series, keys, date_col, series_date_col), [*keys, date_col]
    )


def lookup_nearest_in_time(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
) -> DataFrame:
    """Find the nearest candidate for each distinct key and `time_col` (in seconds) in `probes`.

    Matches must be within `tolerance` seconds, and ties go to the earlier candidate. Candidates
    must be unique per key and second. Time is bucketed, and candidates near a boundary are
    replicated to the adjacent bucket, which avoids a range join. Unmatched probes are dropped.
    """
    ts = col(time_col)
    bucket_seconds = max(SECONDS_PER_DAY, 2 * tolerance)
    buckets = array(
        *(floor((ts + offset) / bucket_seconds) for offset in (-tolerance, tolerance))
    )
    value_cols = [name for name in candidates.columns if name not in (*keys, time_col)]
    candidate_rows = candidates.select(
        *keys,
        time_col,
        struct(time_col, *value_cols).alias("_found"),
        explode(array_distinct(buckets)).alias("_slot"),
    )
    probe_keys = probes.select(
        *keys, time_col, floor(ts / bucket_seconds).alias("_slot")
    ).distinct()
    with_neighbors = union_all([candidate_rows, probe_keys]).withColumns(
        {
            "_before": _last_series_row([*keys, "_slot"], ts.asc()),
            "_after": _last_series_row([*keys, "_slot"], ts.desc()),
        }
    )
    gap_before = ts - col("_before")[time_col]
    gap_after = col("_after")[time_col] - ts
    nearest = when(gap_before <= least(gap_after, lit(tolerance)), col("_before"))
    nearest = nearest.when(gap_after <= tolerance, col("_after"))
    return with_neighbors.filter(col("_found").isNull() & nearest.isNotNull()).select(
        *keys, time_col, *(nearest[name].alias(name) for name in value_cols)
    )


def _last_series_row(keys: Sequence[str], sort_order: Column) -> Column:
    """Return the last series row up to the current row. On ties, series rows sort before probes."""
    window = Window.partitionBy(*keys).orderBy(sort_order, col("_found").isNull())
    return last("_found", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def valid_until(keys: Sequence[str], period_col: str, last_period: Column) -> Column:
    """Return a row's last valid period: the one before its key's next row, or `last_period`."""
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return coalesce(next_period - 1, last_period)


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    last_period: Column,
    keep: Column | None = None,
) -> DataFrame:
    """Forward-fill rows over numbered periods until the key's next row, or through `last_period`.

    Rows must be unique per key and period, with none after `last_period`. A row that fails the
    `keep` predicate still ends the previous row's interval, but is dropped before filling.
    """
    intervals = df.withColumn("_until", valid_until(keys, period_col, last_period))
    filtered = intervals if keep is None else intervals.filter(keep)
    return filtered.withColumn(
        period_col, explode(sequence(period_col, "_until"))
    ).drop("_until")


def compute_running_totals(
    movements: DataFrame,
    keys: Sequence[str],
    period_col: str,
    delta: FixedPointAmount,
    output_col: str,
) -> DataFrame:
    """Compute each key's running total of `delta` for every period in which it has a movement."""
    per_period = movements.groupBy(*keys, period_col).agg(
        F.sum(delta.whole).alias("whole"), F.sum(delta.ticks).alias("ticks")
    )
    window = Window.partitionBy(*keys).orderBy(period_col)
    running_total = FixedPointAmount(
        F.sum("whole").over(window), F.sum("ticks").over(window), delta.decimals
    )
    return per_period.select(*keys, period_col, running_total.value.alias(output_col))


def compute_holdings_per_period(
    movements: DataFrame,
    keys: Sequence[str],
    period_col: str,
    delta: FixedPointAmount,
    last_period: Column,
) -> DataFrame:
    """Compute each key's period-end `quantity` through `last_period`, keeping positive values."""
    holdings = compute_running_totals(movements, keys, period_col, delta, "quantity")
    return fill_forward(
        holdings, keys, period_col, last_period, keep=col("quantity") > 0
    )


def generate_periods_since_first(
    df: DataFrame, keys: Sequence[str], period_col: str, last_period: Column
) -> DataFrame:
    """Generate one row per period from each key's first period through `last_period`."""
    first_periods = df.groupBy(*keys).agg(F.min(period_col).alias(period_col))
    return first_periods.withColumn(
        period_col, explode(sequence(period_col, last_period))
    )

"""Cumulative aggregations over ordered groups of any size.

A window processes a whole group in one task. Here, groups above a row limit are split into
segments: contiguous ranges of the sort order. Each segment is aggregated independently, a second
window over those few aggregates computes each segment's starting value, and all segments then run
in parallel. If no group exceeds the limit, the plan is a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from lastro.session import checkpointed

MAX_GROUP_ROWS_SETTING = "spark.lastro.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

# Limit on large-group keys collected to the driver. Above it, every group is split instead.
MAX_LISTED_GROUPS = 10_000

SEGMENT = "_segment"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one ordered group to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def with_global_row_number(
    rows: DataFrame, order: str | list[str], name: str
) -> DataFrame:
    """Add a 1-based row number by a unique `order`, without shuffling to a single partition."""
    position_columns = {
        "_part": spark_partition_id(),
        name: monotonically_increasing_id(),
    }
    sorted_rows = checkpointed(rows.orderBy(order).withColumns(position_columns))
    partition_stats = sorted(
        sorted_rows.groupBy("_part").agg(F.min(name), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(partition_stats, starts)
    ]
    # Safe to broadcast: one row per partition.
    offsets_df = broadcast(
        rows.sparkSession.createDataFrame(offsets, "_part INT, _shift BIGINT")
    )
    numbered = sorted_rows.join(offsets_df, "_part").withColumn(
        name, col(name) + col("_shift")
    )
    return numbered.drop("_part", "_shift")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and totally ordered within each group by `order`.

    If `is_split` is true, the rows have a `SEGMENT` column, which is null for unsplit groups.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        segment: Column,
        max_rows: int | None = None,
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Count the rows per group and split large groups by `segment`. Triggers one Spark job.

        `segment` must be non-null and non-decreasing along `order`, such as the day.
        If `rows` is expensive to compute, pass a cheaper DataFrame to count as `sized_by`. It must
        have at least as many rows per key.
        """
        spark = rows.sparkSession
        sizes = (rows if sized_by is None else sized_by).groupBy(*keys).count()
        large_keys = sizes.filter(
            col("count") > (max_rows or get_max_group_rows(spark))
        ).select(*keys)
        collected_keys = large_keys.limit(MAX_LISTED_GROUPS + 1).toArrow()
        if not collected_keys.num_rows:
            return cls(rows, keys, order)
        if collected_keys.num_rows > MAX_LISTED_GROUPS:
            return cls(rows.withColumn(SEGMENT, segment), keys, order, is_split=True)
        flags = spark.createDataFrame(collected_keys, large_keys.schema).withColumn(
            "_large", lit(True)
        )
        flagged = rows.join(broadcast(flags), list(keys), "left")
        segmented = flagged.select(
            *rows.columns, when(col("_large"), segment).alias(SEGMENT)
        )
        return cls(segmented, keys, order, is_split=True)

    @classmethod
    def by_row_count(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Like `of`, but split by row count when `order` has no natural segments of bounded size.

        Rows in large groups are sorted globally and split every `get_max_group_rows` rows.
        Segments are numbered consecutively from 0.
        """
        groups = cls.of(rows, keys, order, lit(0).cast("long"), sized_by=sized_by)
        if not groups.is_split:
            return groups
        large = with_global_row_number(
            groups.cut_groups().rows.drop(SEGMENT), [*keys, *order], SEGMENT
        )
        segment = expr(f"({SEGMENT} - 1) DIV {get_max_group_rows(rows.sparkSession)}")
        small = groups.rows.filter(col(SEGMENT).isNull())
        return replace(
            groups, rows=small.unionByName(large.withColumn(SEGMENT, segment))
        )

    @property
    def parts(self) -> list[str]:
        """The partition columns: the group keys, plus `SEGMENT` if groups are split."""
        return [*self.keys, SEGMENT] if self.is_split else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.parts).orderBy(*self.order)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return replace(self, rows=self.rows.withColumns(columns))

    def running_sum(self, **values: Column) -> OrderedGroups:
        """Add the running sum of each value through the current row, preserving its data type."""
        return self._running(values, F.sum, lambda a, b: coalesce(a + b, a, b))

    def running_min(self, **values: Column) -> OrderedGroups:
        """Add the running minimum of each value through the current row, ignoring nulls."""
        return self._running(values, F.min, least)

    def running_max(self, **values: Column) -> OrderedGroups:
        """Add the running maximum of each value through the current row, ignoring nulls."""
        return self._running(values, F.max, greatest)

    def cut_groups(self) -> OrderedGroups:
        """Return only the groups that were split into segments."""
        return replace(self, rows=self.rows.filter(col(SEGMENT).isNotNull()))

    def whole_groups(self) -> OrderedGroups:
        """Return only the unsplit groups."""
        if not self.is_split:
            return self
        unsplit = self.rows.filter(col(SEGMENT).isNull()).drop(SEGMENT)
        return replace(self, rows=unsplit, is_split=False)

    def with_segment_values(self, values: DataFrame) -> OrderedGroups:
        """Left-join a DataFrame with one row per segment. Unsplit groups get nulls."""
        return replace(self, rows=self.rows.join(values, self.parts, "left"))

    def in_task_order(self) -> DataFrame:
        """Repartition and sort so each unsplit group or segment is contiguous in one partition."""
        return self.rows.repartition(*self.parts).sortWithinPartitions(
            *self.parts, *self.order
        )

    def _running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        groups = self.with_columns(**values)
        dtypes = {name: groups.rows.schema[name].dataType for name in values}
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_totals = {
            name: aggregate(name).over(running_window).cast(dtype)
            for name, dtype in dtypes.items()
        }
        if not self.is_split:
            return groups.with_columns(**local_totals)

        segment_window = Window.partitionBy(*self.keys).orderBy(SEGMENT)
        preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
        per_segment = groups.cut_groups().rows.groupBy(*self.parts)
        prefix_totals = per_segment.agg(
            *(aggregate(name).alias(name) for name in values)
        ).select(
            *self.parts,
            struct(
                *(
                    aggregate(name)
                    .over(preceding_window)
                    .cast(dtypes[name])
                    .alias(name)
                    for name in values
                )
            ).alias("_carried"),
        )
        totals = {
            name: combine(local_totals[name], col("_carried")[name]).cast(dtype)
            for name, dtype in dtypes.items()
        }
        rows = groups.with_segment_values(prefix_totals).rows
        return replace(self, rows=rows.withColumns(totals).drop("_carried"))

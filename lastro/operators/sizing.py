"""Shuffle partition sizing that keeps per-task memory bounded as the input grows.

Adaptive query execution sizes tasks by compressed bytes and never exceeds the session's shuffle
partition count. These estimates use row counts instead. They affect only how rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from lastro.operators.ordered import get_max_group_rows

_MIN_TASK_ROWS = 5_000

# Approximate number of rows sampled from a group at the per-task row limit.
_COUNTED_PER_TASK = 2_000


class WorkloadEstimate(NamedTuple):
    """The estimated number of `tasks` and the keys of any groups too `large` for a single task."""

    tasks: int
    large: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], unique_cols: Sequence[str]
    ) -> WorkloadEstimate:
        """Estimate the workload with one small job. `unique_cols` must uniquely identify a row."""
        max_rows = get_max_group_rows(df.sparkSession)
        sample_interval = max(max_rows // _COUNTED_PER_TASK, 1)
        # Unlike a random sample, a hash filter is deterministic and is pushed down before parsing.
        sample = df.filter(xxhash64(*unique_cols) % sample_interval == 0)
        sizes = sample.groupBy(*keys).agg((count("*") * sample_interval).alias("_size"))
        total, largest = (
            n or 0 for n in sizes.agg(F.sum("_size"), F.max("_size")).first()
        )
        large_groups = (
            sizes.filter(col("_size") > max_rows).drop("_size")
            if largest > max_rows
            else None
        )
        return cls(estimate_task_count(df.sparkSession, total), large_groups)


def is_in_large_group(large_groups: DataFrame) -> Column:
    """Return a non-null predicate matching rows in `large_groups`, including those with null keys.

    Eagerly runs a job to collect the key hashes, which number fewer than the tasks. On a hash
    collision, all rows of the colliding small group are also treated as large.
    """
    key_hash = xxhash64(*large_groups.columns)
    return key_hash.isin(
        [value for (value,) in large_groups.select(key_hash).collect()]
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to stay within `get_max_group_rows`, in full waves across cores."""
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(row_count / get_max_group_rows(spark))
    full_wave_tasks = math.ceil(min_tasks / cores) * cores
    return max(min_tasks, min(full_wave_tasks, row_count // _MIN_TASK_ROWS), 2)

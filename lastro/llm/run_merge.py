"""K-way merge of sorted runs, using range partitioning and a loser tree per partition."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_OUTPUT_BATCH_ROWS = 8192


def merge_runs(runs: DataFrame, key: str, rows_per_range: int) -> DataFrame:
    """Merge sorted runs into a global order by `key`, which must be binary, unique and non-null.

    Each output partition is one `key_range`, numbered in key order, with up to about
    `rows_per_range` rows. Each task merges its slice of every run without re-sorting. Slice
    boundaries are detected where the key decreases, so the result is independent of arrival order.
    """
    min_ranges = math.ceil(runs.count() / rows_per_range)
    n_ranges = max(min_ranges, runs.sparkSession.sparkContext.defaultParallelism)
    partitioned = runs.repartitionByRange(n_ranges, key)
    merged = partitioned.mapInArrow(partial(_merge_slices, key=key), runs.schema)
    return merged.withColumn("key_range", spark_partition_id())


def merge_order(keys: Sequence, run_starts: Sequence[int]) -> Iterator[int]:
    """Yield the indexes of `keys` in key order, given sorted runs beginning at `run_starts`.

    Uses a loser tree: each internal node stores the run that lost the comparison at that node.
    When the winning run advances, only its path to the root is replayed, one comparison per level.
    """
    k = len(run_starts)
    cursors = list(run_starts)
    run_ends = [*run_starts[1:], len(keys)]

    def precedes(run: int, other: int) -> bool:
        if cursors[run] == run_ends[run]:
            return False
        return (
            cursors[other] == run_ends[other]
            or keys[cursors[run]] < keys[cursors[other]]
        )

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    for _ in range(len(keys)):
        yield cursors[winner]
        cursors[winner] += 1
        node = (winner + k) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_slices(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    rows = pa.concat_batches(input_batches)
    keys = rows[key]
    run_boundaries = np.flatnonzero(pc.less(keys[1:], keys[:-1])) + 1
    for indexes in batched(
        merge_order(keys.to_pylist(), [0, *run_boundaries.tolist()]), _OUTPUT_BATCH_ROWS
    ):
        yield rows.take(pa.array(indexes))

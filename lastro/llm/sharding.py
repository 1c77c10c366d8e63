"""Contiguous sharding that minimises the maximum shard size without splitting groups."""

from __future__ import annotations

import heapq
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from lastro.llm.frames import AliasedFrame, text_bytes, text_digest, with_prefix_sums
from lastro.llm.stored_rows import (
    number_rows_by_file_offset,
    stored_order,
    with_row_addresses,
)
from lastro.session import saved

_PAGES_PER_FETCH = 96
_MAX_CACHED_BOUNDARIES = 1 << 23


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order: str | None = "doc_id",
    group: str | None = None,
    page_bytes: int = 1 << 18,
) -> DataFrame:
    """Add each row's `size`, `shard` and `slot` (its zero-based position within the shard).

    A row's size is the UTF-8 length of its full `text` plus 1. Rows with the same value in the
    `group` column (by default, the same text) stay together. Groups are sorted by their first row
    in the `order` column, or in file storage order if `order` is None. A binary search finds the
    minimum capacity at which greedy packing needs at most `n_shards`, and that packing defines the
    boundaries. If it uses fewer shards, for example because of one very large group, the largest
    shards are split in half, so a shard is empty only if there are too few groups.

    In storage order, texts are not shuffled if every group is already contiguous, as it is after
    deduplication. Otherwise they are shuffled once. The result is the same either way.

    Null texts are treated as empty, null group keys form one group, and nulls in `order` sort last.
    Ties are broken by a row fingerprint, and duplicate rows get adjacent slots. Other columns pass
    through unless they share a name with an output column. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    aliased = AliasedFrame(docs)
    if order is None:
        rows = with_row_addresses(aliased.rows)
        sort_key = stored_order()
    else:
        rows = aliased.rows
        sort_key = struct(aliased[order].isNull(), aliased[order])
    group_key = aliased.text if group is None else to_json(struct(aliased[group]))
    size = text_bytes(aliased.text) + 1
    row_metadata = saved(
        rows.select(
            aliased.row_key,
            sort_key.alias("place"),
            text_digest(group_key).alias("group"),
            size.alias("size"),
            # A unique tie-breaker lets even identical rows be distributed across tasks.
            monotonically_increasing_id().alias("copy"),
            *{"address"}.intersection(rows.columns),
        )
    )
    group_sort_keys = saved(
        row_metadata.groupBy("group").agg(F.min("place").alias("head"))
    )
    row_offsets = with_prefix_sums(
        row_metadata.join(group_sort_keys, "group"),
        ["head", "group", "place", "row_key", "copy"],
        offset=col("size"),
        row_no=lit(1),
    )
    row_offsets = saved(row_offsets.drop("head", "place", "copy"))
    groups = row_offsets.groupBy("group").agg(
        F.min("offset").alias("start"),
        F.max(col("offset") + col("size")).alias("end"),
        F.min("row_no").alias("row_no"),
    )
    groups = saved(groups.drop("group").orderBy("start"))

    splits = find_minimax_boundaries(groups, n_shards, page_bytes)
    shard_start_rows = [
        row.row_no for row in groups.filter(col("start").isin(splits)).collect()
    ]
    result_columns = ("size", "shard", "slot")
    if (numbered := number_rows_by_file_offset(rows, row_offsets)) is not None:
        return aliased.restore(
            _with_slots(numbered.withColumn("size", size), shard_start_rows),
            *result_columns,
        )
    return aliased.join_back(
        _with_slots(row_offsets, shard_start_rows).select("row_key", *result_columns)
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(
    groups: DataFrame, n_shards: int, page_bytes: int
) -> list[int]:
    """Return the start offset of every shard but the first, for contiguous (start, end) groups."""
    total_bytes, max_group_bytes = groups.agg(
        F.max("end"), F.max(col("end") - col("start"))
    ).first()
    if total_bytes is None:
        return []
    boundaries = _BoundaryIndex(groups, total_bytes, page_bytes)

    def find_greedy_splits(capacity: int) -> list[int] | None:
        splits = [0]
        while splits[-1] + capacity < total_bytes:
            if len(splits) == n_shards:
                return None
            splits.append(boundaries.around(splits[-1] + capacity, stride=capacity)[0])
        return splits

    avg_shard_bytes = -(-total_bytes // n_shards)
    low = max(avg_shard_bytes, max_group_bytes)
    high = avg_shard_bytes + max_group_bytes
    capacity = low
    while low < high:
        low, high = (
            (low, capacity) if find_greedy_splits(capacity) else (capacity + 1, high)
        )
        capacity = (low + high) // 2
    splits = find_greedy_splits(low)

    shard_heap = sorted(
        (start - end, start, end) for start, end in pairwise([*splits, total_bytes])
    )
    while shard_heap and len(splits) < n_shards:
        _, start, end = heapq.heappop(shard_heap)
        candidates = [
            split
            for split in boundaries.around((start + end) // 2, total_bytes)
            if start < split < end
        ]
        if candidates:
            splits.append(
                split := min(candidates, key=lambda split: abs(2 * split - start - end))
            )
            heapq.heappush(shard_heap, (start - split, start, split))
            heapq.heappush(shard_heap, (split - end, split, end))
    return sorted(splits)[1:]


class _BoundaryIndex:
    """Index of group boundaries that loads pages of offsets on demand.

    A page spans `page_bytes` bytes, so it holds at most that many groups, and the cache is bounded.
    Groups are stored sorted, so Parquet predicate pushdown can skip the data outside those pages.
    """

    def __init__(self, groups: DataFrame, total_bytes: int, page_bytes: int) -> None:
        self._groups = groups
        self._total = total_bytes
        self._page_bytes = page_bytes
        self._pages: set[int] = set()
        self._known = np.empty(0, np.int64)

    def around(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the (start, end) of the group at `offset`, prefetching at `stride` intervals."""
        if offset // self._page_bytes not in self._pages:
            prefetch_offsets = range(offset, self._total, stride)[
                : _PAGES_PER_FETCH // 3
            ]
            self._load(
                {
                    pos // self._page_bytes + delta
                    for pos in prefetch_offsets
                    for delta in (-1, 0, 1)
                }
            )
        end_idx = np.searchsorted(self._known, offset, "right")
        return int(self._known[end_idx - 1]), int(self._known[end_idx])

    def _load(self, pages: set[int]) -> None:
        if len(self._known) > _MAX_CACHED_BOUNDARIES:
            self._pages, self._known = set(), self._known[:0]
        page_starts = sorted(page * self._page_bytes for page in pages - self._pages)
        predicates = (
            expr(f"start < {offset + self._page_bytes} AND end > {offset}")
            for offset in page_starts
        )
        bounds = (
            self._groups.filter(reduce(or_, predicates))
            .select("start", "end")
            .toArrow()
        )
        self._known = np.union1d(
            self._known, np.concatenate([c.to_numpy() for c in bounds.columns])
        )
        self._pages |= pages


def _with_slots(df: DataFrame, shard_start_rows: list[int]) -> DataFrame:
    """Add `shard` and `slot`, given the starting `row_no` of every shard but the first."""
    starts = lit([0, *sorted(shard_start_rows)]).cast("array<long>")
    preceding_starts = F.filter(starts, lambda start: start <= col("row_no"))
    with_shard = df.withColumn("shard", F.size(preceding_starts) - 1)
    return with_shard.withColumn("slot", col("row_no") - starts[col("shard")])

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest

from lastro.llm import queries
from lastro.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from tests.builders import make_df, collect_sorted
from tests.llm import corpus
from tests.llm.corpus import documents


def reference_min_capacity(sizes, n_shards):
    """Return the minimum shard capacity over all contiguous partitions, by dynamic programming."""

    @cache
    def find_min_capacity(start, shards_left):
        if shards_left == 1 or start == len(sizes):
            return sum(sizes[start:])
        ends = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), find_min_capacity(end, shards_left - 1))
            for end in ends
        )

    return find_min_capacity(0, n_shards)


@pytest.mark.parametrize(
    ("seed", "n_groups", "n_shards", "huge"),
    [(1, 60, 7, 0), (2, 60, 16, 900), (3, 40, 4, 200), (4, 3, 5, 0), (5, 9, 1, 0)],
)
def test_boundaries_are_optimal_and_use_every_shard(
    spark, seed, n_groups, n_shards, huge
):
    random = Random(seed)
    sizes = [random.randint(1, 60) for _ in range(n_groups)]
    sizes[random.randrange(n_groups)] += huge
    offsets = list(accumulate(sizes, initial=0))
    groups = make_df(spark, "start long, end long", pairwise(offsets))
    boundaries = find_minimax_boundaries(groups, n_shards, page_bytes=16)
    assert (
        set(boundaries) <= set(offsets[1:-1])
        and len(set(boundaries)) == min(n_shards, n_groups) - 1
    )
    max_shard_size = max(
        end - start for start, end in pairwise([0, *boundaries, offsets[-1]])
    )
    assert max_shard_size == reference_min_capacity(sizes, n_shards)


def test_edge_case_rows_are_ordered_by_first_row_of_group(spark, spread):
    long_text = "x" * 99_999
    rows = [
        (1, "é"),
        (2, None),
        (3, long_text),
        (4, "é"),
        (4, "é"),
        (5, ""),
        (None, "end"),
        (6, "b"),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows), "size", "Shard")
    assigned = assign_shards(docs, 3).orderBy("shard", "slot").collect()
    assert [(row.shard, row.slot, row.doc_id, row.size) for row in assigned] == [
        *[(0, 0, 1, 3), (0, 1, 4, 3), (0, 2, 4, 3), (0, 3, 2, 1), (0, 4, 5, 1)],
        *[(1, 0, 3, 100_000), (2, 0, 6, 2), (2, 1, None, 4)],
    ]
    corpus.assert_clashing_columns_survive(assigned)


def test_written_shards_preserve_storage_order_and_custom_groups(
    spark, spread, tmp_path
):
    rows = [(n, "t", f"site{n // 5}") for n in range(60)]
    documents(spark, rows).orderBy("doc_id", ascending=False).write.parquet(
        f"{tmp_path}/in"
    )
    assigned = assign_shards(
        spark.read.parquet(f"{tmp_path}/in"), 5, order=None, group="source"
    )
    write_shards(assigned, f"{tmp_path}/out")
    shard_files = (sorted(tmp_path.glob(f"out/shard={n}/*.parquet")) for n in range(5))
    shards = [pq.read_table(paths)["doc_id"].to_pylist() for paths in shard_files]
    assert sum(shards, []) == list(range(59, -1, -1))
    assert sorted(map(len, shards)) == [5, 10, 15, 15, 15]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []


def test_sample_manifest_is_complete_and_balanced(spark, sample_dir):
    texts = dict(
        collect_sorted(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    slots = defaultdict(list)
    shard_sizes = Counter()
    group_sizes = Counter()
    shard_by_text = {}
    for row in rows:
        data = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(data) + 1,
            zlib.crc32(data),
            "bytes",
        )
        assert shard_by_text.setdefault(data, row.shard) == row.shard
        slots[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
        group_sizes[data] += row.size
    assert all(sorted(slots[n]) == list(range(len(slots[n]))) != [] for n in range(16))
    assert max(shard_sizes.values()) <= shard_sizes.total() / 16 + max(
        group_sizes.values()
    )

    def count_required_shards(capacity):
        count, free_bytes = 0, 0
        for data in dict.fromkeys(text.encode() for text in texts.values()):
            count, free_bytes = (
                (count + 1, capacity)
                if group_sizes[data] > free_bytes
                else (count, free_bytes)
            )
            free_bytes -= group_sizes[data]
        return count

    max_shard_size = max(shard_sizes.values())
    assert (
        max_shard_size == max(group_sizes.values())
        or count_required_shards(max_shard_size - 1) > 16
    )

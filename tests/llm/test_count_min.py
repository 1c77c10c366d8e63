from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lastro.llm.count_min import SparseCounters, CountMin, SketchMerge, sum_counters


def random_hashes(count: int, seed: int = 2) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def as_dict(counters: SparseCounters) -> dict[int, int]:
    return dict(zip(counters.cells.tolist(), counters.counts.tolist(), strict=True))


@pytest.mark.parametrize("depth, counters_per_hash", [(3, 4), (2, 16)])
def test_sketch_never_underestimates_and_filters_most_singletons(
    depth, counters_per_hash
):
    hashes = random_hashes(50_000)
    sketch = CountMin(depth, counters_per_hash * 51_000)
    merged = SparseCounters.merged([sketch.of(hashes), sketch.of(hashes[:1000])])
    candidates = sketch.estimated_repeated(hashes, merged.saturated_cells())
    assert candidates[:1000].tolist() == list(range(1000))
    assert 0 < len(candidates[1000:]) / 49_000 < 0.02


def test_merged_sketches_equal_sketch_of_full_input():
    hashes = random_hashes(3000) % 2000
    sketch = CountMin(2, 5000)
    partial_sketches = [sketch.of(chunk) for chunk in np.split(hashes, [0, 10, 1500])]
    assert as_dict(SparseCounters.merged(partial_sketches)) == as_dict(
        sketch.of(hashes)
    )


@pytest.mark.parametrize(
    "hits", [[], [0], [7] * 1000, [255, 0, 511, 511, 2**40, 2**62, 2**62]]
)
def test_counters_saturate_and_round_trip_through_packing(hits):
    counters = SparseCounters.tally([np.array(hits, np.int64)])
    expected = {cell: min(n, 2) for cell, n in Counter(hits).items()}
    assert (
        as_dict(SparseCounters.unpacked(len(expected), counters.packed())) == expected
    )


@pytest.mark.parametrize(
    "n_blocks, bytes_per_hash", [(8, 2.5), (5000, 5), (16_000_000, 8)]
)
def test_message_count_and_size_are_bounded_for_any_block_count(
    n_blocks, bytes_per_hash
):
    hashes = random_hashes(200_000)
    sketch = CountMin(2, 16 * len(hashes) * n_blocks)
    messages = SketchMerge.for_blocks(sketch, n_blocks, 256).dealt(
        n_blocks - 1, sketch.of(hashes)
    )
    assert len(messages) <= 256
    assert messages.nbytes < bytes_per_hash * len(hashes)
    assert as_dict(sum_counters(messages)) == as_dict(sketch.of(hashes))


@pytest.mark.parametrize("max_fan_out, n_steps", [(256, 1), (4, 2), (3, 3)])
def test_each_block_receives_exactly_its_saturated_counters(
    spark, spread, max_fan_out, n_steps
):
    sketch = CountMin(2, 20_000)
    blocks = [sketch.of(random_hashes(100 * (n % 4), n) % 3000) for n in range(11)]
    merge = SketchMerge.for_blocks(sketch, len(blocks), max_fan_out)
    assert merge.n_steps == n_steps
    messages = pa.concat_tables(
        merge.dealt(n, counters) for n, counters in enumerate(blocks)
    )
    replies = merge.saturated_by_block(
        spark.createDataFrame(messages.combine_chunks())
    ).toArrow()

    totals = sum((Counter(as_dict(counters)) for counters in blocks), Counter())
    for n, counters in enumerate(blocks):
        received_cells = sum_counters(
            replies.filter(pc.field("recipient") == n)
        ).saturated_cells()
        assert list(received_cells) == [
            cell for cell in counters.cells if totals[cell] > 1
        ]

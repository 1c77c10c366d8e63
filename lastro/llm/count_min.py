"""A distributed count-min sketch, built per corpus block and merged across tasks in steps.

The sketch grows with the corpus to limit false positives, so no task ever holds all of it. Each
block's sketch is sparse, and its zeros are run-length encoded. It is partitioned into a bounded
number of ranges (the fan-out), and each range is summed across that many blocks. The partial sums
are partitioned and summed again until every range has the counts of all blocks. A task thus holds
about one block's counters, and the message count scales with blocks times steps. Three steps with
a fan-out of 256 merge 16 million blocks.

The sketch only needs to detect repeated hashes, so counters saturate at 2. Saturated counters are
sent back along the same path, each only to the blocks that contributed to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lastro.llm.batches import group_round_robin, find_run_starts
from lastro.llm.words import generate_odd_constants, mix64

SATURATED = 2

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "recipient": pa.int32(),
        "sender": pa.int32(),
        "n_counters": pa.int64(),
        "planes": pa.list_(pa.binary()),
    }
)
COUNTER_MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)


class SparseCounters(NamedTuple):
    """The non-zero counters of a sketch, sorted by cell index."""

    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def tally(cls, cell_arrays: Iterable[np.ndarray]) -> SparseCounters:
        """Count the occurrences of each cell index, capped at `SATURATED`."""
        cells = np.sort(np.concatenate([np.empty(0, np.int64), *cell_arrays]))
        starts = find_run_starts(cells)
        counts = np.minimum(np.diff(starts, append=len(cells)), SATURATED)
        return cls(cells[starts], counts.astype(np.uint8))

    @classmethod
    def merged(cls, parts: Iterable[SparseCounters]) -> SparseCounters:
        """Merge counters by saturating addition, which is commutative and associative."""
        return cls.tally(np.repeat(*part) for part in parts)

    @classmethod
    def unpacked(cls, n_counters: int, planes: list[bytes]) -> SparseCounters:
        decompressed = (pa.decompress(plane, n_counters, "zstd") for plane in planes)
        counts, *delta_bytes = (
            np.frombuffer(plane, np.uint8) for plane in decompressed
        )
        deltas = sum(
            plane.astype(np.int64) << 8 * i for i, plane in enumerate(delta_bytes)
        )
        return cls(np.cumsum(deltas) - 1, counts)

    def packed(self) -> list[bytes]:
        """Separately compress the counts and each byte plane of the delta-encoded cell indexes."""
        deltas = np.diff(self.cells, prepend=-1)
        shifts = range(0, int(deltas.max(initial=1)).bit_length(), 8)
        planes = [
            self.counts,
            *((deltas >> shift).astype(np.uint8) for shift in shifts),
        ]
        return [pa.compress(plane, "zstd", asbytes=True) for plane in planes]

    def only(self, indexer: np.ndarray | slice) -> SparseCounters:
        return SparseCounters(self.cells[indexer], self.counts[indexer])

    def saturated_cells(self) -> pd.Index:
        return pd.Index(self.cells[self.counts == SATURATED])


@dataclass(frozen=True)
class CountMin:
    """The sketch dimensions shared by all blocks: `depth` rows of `width` counters."""

    depth: int
    width: int

    def of(self, hashes: np.ndarray) -> SparseCounters:
        """Build a sketch from 64-bit hashes. Each hash increments one counter in every row."""
        return SparseCounters.tally(
            self._cells(hashes, row) for row in range(self.depth)
        )

    def estimated_repeated(self, hashes: np.ndarray, saturated: pd.Index) -> np.ndarray:
        """Return the indexes of hashes whose minimum counter is saturated (no false negatives)."""
        candidates = np.arange(len(hashes))
        for row in range(self.depth):
            candidates = candidates[
                saturated.get_indexer(self._cells(hashes[candidates], row)) >= 0
            ]
        return candidates

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        salt = generate_odd_constants(self.depth, seed=4)[row]
        return (mix64(hashes ^ salt) % self.width).view(np.int64) + row * self.width


@dataclass(frozen=True)
class SketchMerge:
    """A plan for merging the sketches of up to `fan_out ** n_steps` numbered blocks."""

    sketch: CountMin
    fan_out: int
    n_steps: int

    @classmethod
    def for_blocks(
        cls, sketch: CountMin, n_blocks: int, max_fan_out: int
    ) -> SketchMerge:
        """Plan a merge with the fewest steps, then the smallest fan-out, that cover `n_blocks`."""
        n_steps = next(n for n in count(1) if max_fan_out**n >= n_blocks)
        return cls(sketch, next(n for n in count(1) if n**n_steps >= n_blocks), n_steps)

    def dealt(self, sender: int, counters: SparseCounters, step: int = 0) -> pa.Table:
        """Range-partition counters into messages for the reducers of this step.

        Senders whose IDs differ only in this step's base-`fan_out` digit share recipients. The
        recipient ID is the sender ID with that digit replaced by the range index.
        """
        final_range_size = -(
            -self.sketch.depth * self.sketch.width // self.fan_out**self.n_steps
        )
        range_size = final_range_size * self.fan_out ** (self.n_steps - 1 - step)
        digits = counters.cells // range_size % self.fan_out
        stride = self.fan_out**step
        base = sender - sender // stride % self.fan_out * stride
        spans = pairwise([*find_run_starts(digits), len(digits)])
        parts = (
            (base + digits[start] * stride, counters.only(slice(start, end)))
            for start, end in spans
        )
        return _encode_messages(sender, parts)

    def saturated_by_block(self, messages: DataFrame) -> DataFrame:
        """Merge the messages from `dealt` and return each block's globally saturated counters."""
        n_ranges = self.fan_out**self.n_steps
        step_inputs = [group_round_robin(messages, "recipient", n_ranges)]
        for step in range(1, self.n_steps):
            sums = step_inputs[-1].applyInArrow(
                self._passing_on(step), COUNTER_MESSAGE_SCHEMA
            )
            step_inputs.append(group_round_robin(sums, "recipient", n_ranges))
        replies = step_inputs.pop().applyInArrow(
            lambda group: _build_replies(group, group), COUNTER_MESSAGE_SCHEMA
        )
        for step_input in reversed(step_inputs):
            cogrouped = step_input.cogroup(
                group_round_robin(replies, "recipient", n_ranges)
            )
            replies = cogrouped.applyInArrow(_build_replies, COUNTER_MESSAGE_SCHEMA)
        return replies

    def _passing_on(self, step: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: self.dealt(
            group["recipient"][0].as_py(), sum_counters(group), step
        )


def sum_counters(messages: pa.Table) -> SparseCounters:
    """Return the saturating sum of the counters in `messages`."""
    return SparseCounters.merged(part for _, part in _decode_messages(messages))


def _build_replies(parts: pa.Table, totals: pa.Table) -> pa.Table:
    """Build a reply to each sender in `parts` with its counters that are saturated in `totals`."""
    saturated = sum_counters(totals).saturated_cells()

    def filter_saturated(part: SparseCounters) -> SparseCounters:
        cells = part.cells[saturated.get_indexer(part.cells) >= 0]
        return SparseCounters(cells, np.full(len(cells), SATURATED, np.uint8))

    replies = (
        (sender, filter_saturated(part)) for sender, part in _decode_messages(parts)
    )
    return _encode_messages(parts["recipient"][0].as_py(), replies)


def _encode_messages(
    sender: int, parts: Iterable[tuple[int, SparseCounters]]
) -> pa.Table:
    rows = [
        {
            "recipient": recipient,
            "sender": sender,
            "n_counters": len(part.cells),
            "planes": part.packed(),
        }
        for recipient, part in parts
        if len(part.cells)
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def _decode_messages(messages: pa.Table) -> Iterator[tuple[int, SparseCounters]]:
    for row in messages.to_pylist():
        yield row["sender"], SparseCounters.unpacked(row["n_counters"], row["planes"])

"""Repeated-passage deduplication with a count-min sketch prefilter.

Documents are partitioned once into blocks of bounded size.

1. Each block counts its word windows in a count-min sketch with saturating counters.
2. The sketches are merged, and each block receives its saturated counters. Counters only
   overestimate, so there are no false negatives. No windows have been shuffled at this point.
3. Each block sends the first occurrence of each candidate (a window estimated to be repeated), as
   a 128-bit fingerprint, to its slice (a range partition of the fingerprint space).
4. Each slice groups by exact fingerprint and reports all but the earliest occurrence to the blocks.
5. Each block removes the words covered by those windows.

Each block-slice pair exchanges at most one packed message. Windows are deduplicated within a block
first, which limits skew: even a very common passage adds at most one entry per block to its slice.

Rows with the same id and text hash to the same block. If they would exceed the block size, only one
goes through these steps. Every window in the other copies is a known repeat, so those copies are
cleaned without being shuffled into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from lastro.llm.batches import (
    ArrowRows,
    counts_to_offsets,
    group_round_robin,
    iter_chunks,
    concat_ranges,
    find_run_starts,
)
from lastro.llm.count_min import (
    COUNTER_MESSAGE_SCHEMA,
    CountMin,
    SketchMerge,
    sum_counters,
)
from lastro.llm.frames import MAX_ID, AliasedFrame, broadcast_if_small, text_bytes
from lastro.llm.words import RollingHash, TokenizedTexts
from lastro.operators.keyed import with_group_totals
from lastro.session import saved

_MESSAGE_SCHEMA = "recipient int, sender long, payload binary"
_RESULT_SCHEMA = """text string, n_words long, n_removed long,
    removed_spans array<struct<start:long,end:long>>"""
_WORKING_COLUMNS = ["block", "rank", "draw", "text"]
_OCCURRENCE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("rank", "<i8"), ("word", "<u4")]
)

# Estimated per-row overhead, so that blocks of empty texts are also bounded in size.
_ROW_BYTES = 64

# Typical word size including its separator. Used to size the sketch before windows are counted.
_WORD_BYTES = 6


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    sketch_depth: int = 2,
    counters_per_window: float = 16.0,
    block_bytes: int = 6 << 20,
    merge_fan_out: int = 256,
) -> DataFrame:
    """Remove from each `text` every sequence of `window` words that has an earlier occurrence.

    Occurrences are ordered by doc_id, then by position in the text. Words are split on ASCII
    whitespace and compared without normalisation, and every window is checked against the full
    input. The sketch has `sketch_depth` rows, each with about `counters_per_window` counters per
    window, and a task merges parts of at most `merge_fan_out` sketches. These parameters and
    `block_bytes` affect performance only, never the result.

    Returns every row with the cleaned `text` (remaining formatting is preserved), `n_words`,
    `n_removed` and `removed_spans`, the removed word index ranges as [start, end). Null texts stay
    null, and texts shorter than the window are unchanged. Null ids sort last, ties on id are broken
    by a hash of the text, and duplicate rows count as later occurrences. Other columns pass through
    unless they share a name with an output column. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    if merge_fan_out < 2:
        raise ValueError("A merge must add up at least two sketches")
    aliased = AliasedFrame(docs)
    passthrough = aliased.without("text")
    rows = aliased.rows.select(
        *passthrough.rows.columns,
        coalesce(aliased.doc_id, lit(MAX_ID)).alias("rank"),
        shiftrightunsigned(xxhash64(aliased.doc_id, aliased.text), 1).alias("draw"),
        aliased.text.alias("text"),
    )
    group_bytes = F.sum(text_bytes(col("text")) + _ROW_BYTES)
    is_oversized = (count("*") > 1) & (group_bytes > block_bytes)
    group_sizes = rows.groupBy("draw").agg(
        group_bytes.alias("size"), is_oversized.alias("overfills")
    )
    total_bytes, has_oversized = group_sizes.agg(
        F.sum("size"), F.max("overfills")
    ).first()

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil((total_bytes or 0) / block_bytes), parallelism)
    sketch = CountMin(
        sketch_depth, int(counters_per_window * (total_bytes or 0) / _WORD_BYTES) + 1
    )
    steps = _PassageDedupTasks(
        window, n_blocks, SketchMerge.for_blocks(sketch, n_blocks, merge_fan_out)
    )
    if has_oversized:
        rows, copies = _split_duplicates(
            rows, group_sizes.filter("overfills").select("draw")
        )
        cleaned_copies = copies.mapInArrow(
            lambda batches: steps.cut_copies(batches), _build_output_schema(copies)
        )
        cleaned = _cleaned_in_blocks(rows, steps).unionByName(cleaned_copies)
    else:
        cleaned = _cleaned_in_blocks(rows, steps)
    return passthrough.restore(cleaned, *StructType.fromDDL(_RESULT_SCHEMA).names)


def _build_output_schema(rows: DataFrame) -> StructType:
    """Return the schema of `rows` with the working columns replaced by the result columns."""
    passthrough_schema = rows.drop(*_WORKING_COLUMNS).schema
    return StructType(
        passthrough_schema.fields + StructType.fromDDL(_RESULT_SCHEMA).fields
    )


def _split_duplicates(
    rows: DataFrame, skewed_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows whose `draw` is in `skewed_keys`, returning (remaining rows, duplicates)."""
    skewed_keys = broadcast_if_small(saved(skewed_keys))
    skewed_rows = rows.join(skewed_keys, "draw").withColumn(
        "copy", monotonically_increasing_id()
    )
    with_first_copy = with_group_totals(
        saved(skewed_rows), ["draw"], first_copy=F.min("copy")
    )
    deduplicated = with_first_copy.filter("copy = first_copy").select(*rows.columns)
    duplicates = with_first_copy.filter("copy > first_copy").select(*rows.columns)
    return (
        deduplicated.unionByName(rows.join(skewed_keys, "draw", "left_anti")),
        duplicates,
    )


def _cleaned_in_blocks(rows: DataFrame, steps: _PassageDedupTasks) -> DataFrame:
    def group_by_key(df: DataFrame, key: str = "recipient") -> GroupedData:
        return group_round_robin(df, key, steps.n_slices)

    # Block ids increase with `draw`, so tie-breaking does not depend on the number of blocks.
    block_id = shiftright(shiftright("draw", 32) * steps.n_slices, 31).cast("int")
    blocks = group_by_key(rows.withColumn("block", block_id), "block")
    sketches = blocks.applyInArrow(
        lambda block: steps.sketch(block), COUNTER_MESSAGE_SCHEMA
    )
    estimates = steps.merge.saturated_by_block(sketches)
    candidates = blocks.cogroup(group_by_key(estimates)).applyInArrow(
        lambda block, messages: steps.suspects(block, messages), _MESSAGE_SCHEMA
    )
    repeats = group_by_key(candidates).applyInArrow(
        _find_repeated_windows, _MESSAGE_SCHEMA
    )
    return blocks.cogroup(group_by_key(repeats)).applyInArrow(
        lambda block, messages: steps.cut(block, messages), _build_output_schema(rows)
    )


@dataclass(frozen=True)
class _PassageDedupTasks:
    """Executor-side deduplication steps, each applied to one block or slice."""

    window: int
    n_slices: int
    merge: SketchMerge

    def sketch(self, block: pa.Table) -> pa.Table:
        hashes = []
        for chunk in iter_chunks(block):
            words = TokenizedTexts(chunk["text"])
            hashes.append(self._hashes(words, words.windows(self.window)[0], seed=0))
        counters = self.merge.sketch.of(np.concatenate(hashes))
        return self.merge.dealt(block["block"][0].as_py(), counters)

    def suspects(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        saturated = sum_counters(estimates).saturated_cells()
        candidate_chunks, word_offset = [], 0
        for chunk in iter_chunks(_sort_block(block)):
            words = TokenizedTexts(chunk["text"])
            window_starts, counts = words.windows(self.window)
            hashes = self._hashes(words, window_starts, seed=0)
            hits = self.merge.sketch.estimated_repeated(hashes, saturated)
            candidates = np.empty(len(hits), _OCCURRENCE_DTYPE)
            candidates["high"], candidates["low"] = hashes[hits], self._hashes(
                words, window_starts[hits], seed=1
            )
            candidates["rank"] = np.repeat(chunk["rank"].to_numpy(), counts)[hits]
            candidates["word"] = word_offset + window_starts[hits]
            candidate_chunks.append(candidates)
            word_offset += len(words.starts)

        occurrences = np.concatenate(candidate_chunks)
        first_idx, repeat_idx = _split_first_and_repeats(occurrences)
        block_id = block["block"][0].as_py()
        first_occurrences = occurrences[first_idx]
        slice_messages = _encode_messages(
            block_id, self._slices(first_occurrences["high"]), first_occurrences
        )
        # Repeats within the block need no global check. Route them to its negative key, ~block_id.
        local_repeats = _encode_messages(
            block_id,
            np.full(len(repeat_idx), ~block_id),
            occurrences["word"][repeat_idx],
        )
        return pa.concat_tables([slice_messages, local_repeats])

    def cut(self, block: pa.Table, repeats: pa.Table) -> pa.Table:
        window_starts = np.sort(_decode_messages(repeats, "<u4")[1]).astype(np.int64)
        cleaned, word_offset = [], 0
        for chunk in iter_chunks(_sort_block(block)):
            words = TokenizedTexts(chunk["text"])
            low, high = np.searchsorted(
                window_starts, [word_offset, word_offset + len(words.starts)]
            )
            cleaned.append(
                _remove_windows(
                    chunk, words, window_starts[low:high] - word_offset, self.window
                )
            )
            word_offset += len(words.starts)
        return pa.concat_tables(cleaned)

    def cut_copies(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
            words = TokenizedTexts(chunk["text"])
            window_starts = words.windows(self.window)[0]
            yield from _remove_windows(
                chunk, words, window_starts, self.window
            ).to_batches()

    def _hashes(
        self, words: TokenizedTexts, window_starts: np.ndarray, seed: int
    ) -> np.ndarray:
        return RollingHash(words.hashes(seed), seed)(window_starts, self.window)

    def _slices(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition window hashes into slice ids, which increase with the hash."""
        return (hashes >> 32) * self.n_slices >> 32


def _find_repeated_windows(suspects: pa.Table) -> pa.Table:
    """Return a message per block listing its candidates in this slice that also occur earlier."""
    slice_id = suspects["recipient"][0].as_py()
    if slice_id < 0:
        return _encode_messages(slice_id, *_decode_messages(suspects, "<u4"))
    senders, occurrences = _decode_messages(
        suspects.sort_by("sender"), _OCCURRENCE_DTYPE
    )
    _, repeat_idx = _split_first_and_repeats(occurrences)
    return _encode_messages(
        slice_id, senders[repeat_idx], occurrences["word"][repeat_idx]
    )


def _split_first_and_repeats(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of first occurrences (in hash order) and of repeats (in input order)."""
    order = np.lexsort([occurrences[field] for field in ("rank", "low", "high")])
    first_idx = order[
        find_run_starts(occurrences["high"][order], occurrences["low"][order])
    ]
    return first_idx, np.delete(np.arange(len(order)), first_idx)


def _remove_windows(
    chunk: ArrowRows, words: TokenizedTexts, window_starts: np.ndarray, window: int
) -> pa.Table:
    """Remove the windows at word indexes `window_starts` and return the chunk's output rows."""
    doc_idx = np.searchsorted(words.bounds, window_starts, "right") - 1
    run_starts = find_run_starts(
        doc_idx, np.cumsum(np.diff(window_starts, prepend=0) > window)
    )
    starts = window_starts[run_starts]
    doc_idx = doc_idx[run_starts]
    ends = window_starts[np.roll(run_starts, -1) - 1] + window

    # Remove each span with its trailing whitespace, or its leading whitespace if it ends the text.
    is_first = starts == words.bounds[doc_idx]
    is_last = ends == words.bounds[doc_idx + 1]
    from_byte = np.where(
        is_last & ~is_first, words.ends[starts - 1], words.starts[starts]
    )
    to_byte = np.where(
        is_last, words.ends[ends - 1], words.starts.take(ends, mode="clip")
    )
    cut_offsets = (
        np.column_stack([from_byte, to_byte]) - words.text_starts[doc_idx, None]
    ).ravel()
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    span_bounds = counts_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    for i in np.unique(doc_idx):
        edges = [0, *cut_offsets[2 * span_bounds[i] : 2 * span_bounds[i + 1]], None]
        texts[i] = b"".join(
            texts[i][start:end] for start, end in zip(edges[::2], edges[1::2])
        )

    relative_bounds = [starts - words.bounds[doc_idx], ends - words.bounds[doc_idx]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    result_columns = {
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(counts_to_offsets(ends - starts)[span_bounds]),
        "removed_spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
    }
    passthrough = {
        name: chunk[name] for name in chunk.column_names if name not in _WORKING_COLUMNS
    }
    return pa.table(passthrough | result_columns)


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("rank", "ascending"), ("draw", "ascending")])


def _encode_messages(
    sender: int, recipients: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Pack each run of values with the same recipient into one message row.

    Payloads are stored as byte planes: the first byte of every value, then the second, and so on.
    This keeps the nearly constant high bytes contiguous, so they compress well in the shuffle.
    """
    starts = find_run_starts(recipients)
    counts = np.diff(starts, append=len(values))
    width = values.itemsize
    value_bytes = values.view(np.uint8).reshape(-1, width)
    data = np.empty(values.nbytes, np.uint8)
    for plane, indexes in enumerate(_iter_byte_plane_indexes(counts, width)):
        data[indexes] = value_bytes[:, plane]
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts * width).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.table(
        {
            "recipient": recipients[starts].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int64),
            "payload": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def _decode_messages(
    messages: pa.Table, kind: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of senders and values of dtype `kind`."""
    width = np.dtype(kind).itemsize
    counts = pc.binary_length(messages["payload"]).to_numpy() // width
    data = np.frombuffer(b"".join(messages["payload"].to_numpy()), np.uint8)
    value_bytes = np.column_stack(
        [data[indexes] for indexes in _iter_byte_plane_indexes(counts, width)]
    )
    return np.repeat(messages["sender"].to_numpy(), counts), value_bytes.ravel().view(
        kind
    )


def _iter_byte_plane_indexes(counts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield each byte plane's indexes into concatenated payloads with the given value counts.

    In a very large corpus most messages hold a single value, so avoid looping over messages.
    """
    indexes = concat_ranges(counts_to_offsets(counts)[:-1] * width, counts)
    strides = np.repeat(counts, counts)
    for _ in range(width):
        yield indexes
        indexes = indexes + strides

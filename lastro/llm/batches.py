"""Utilities for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that the arrays derived from one chunk of text roughly fit in a core's cache.
CHUNK_BYTES = 1 << 20

ArrowRows = pa.RecordBatch | pa.Table


def iter_chunks(rows: ArrowRows, max_bytes: int = CHUNK_BYTES) -> Iterator[ArrowRows]:
    """Split rows into chunks whose `text` size exceeds `max_bytes` by at most one row."""
    sizes = pc.binary_length(rows["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    for start, stop in pairwise([*find_run_starts(chunk_ids), len(sizes)]):
        yield rows.slice(start, stop - start)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], result_ddl: str
) -> DataFrame:
    """Apply `func` to each chunk of the `text` column and replace the column with the results.

    `result_ddl` declares the result columns, and `func` returns one array or list per column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
            for field, values in zip(arrow_schema, func(chunk["text"]), strict=True):
                chunk = chunk.append_column(field, pa.array(values, field.type))
            yield chunk.drop_columns(["text"])

    return df.mapInArrow(
        map_batches, StructType(df.drop("text").schema.fields + result_schema.fields)
    )


def group_round_robin(df: DataFrame, id_column: str, n_groups: int) -> GroupedData:
    """Group round-robin by a zero-based ID. Hashing so few large groups would skew partitions."""
    n_partitions = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_groups
    )
    return df.repartitionById(n_partitions, col(id_column)).groupBy(id_column)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_hash_list_array(offsets: np.ndarray, hashes: np.ndarray) -> pa.ListArray:
    """Build an array<bigint> column from list offsets and a flat array of 64-bit hashes."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

"""File-based row addressing, used to join results to wide rows without shuffling them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    raise_error,
    struct,
    xxhash64,
)

from lastro.llm.frames import broadcast_if_small
from lastro.operators.keyed import lookup
from lastro.session import saved

_CHANGED_FILES_ERROR = (
    "The input came from other files when it was read again. Write it out first"
)


def stored_order() -> Column:
    """Return a sort key for Spark's write order: part-file number, then position in the file."""
    file_name = input_file_name()
    row_id = monotonically_increasing_id()
    return struct(length(file_name), file_name, input_file_block_start(), row_id)


def with_row_addresses(df: DataFrame) -> DataFrame:
    """Add each row's `address`: a hash of its Parquet `file` path and its `index` in that file.

    Unlike a row's position in a partition, the address is stable however a later read splits the
    files. If Spark has no Parquet file metadata for the input, it is returned without the column.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        file_hash = xxhash64(metadata["file_path"])
        row_index = metadata["row_index"]
        return df.select(
            "*",
            struct(file_hash.alias("file"), row_index.alias("index")).alias("address"),
        )
    except AnalysisException:
        return df


def number_rows_by_file_offset(
    df: DataFrame, row_numbers: DataFrame
) -> DataFrame | None:
    """Add the unique `row_no` that `row_numbers` assigns to each row's address.

    If row numbers are consecutive within each file, they can be derived from one offset per file,
    so only those offsets are joined. Returns None if they are not, or if there are no addresses.
    """
    if "address" not in row_numbers.columns:
        return None
    offset = col("row_no") - col("address.index")
    per_file = row_numbers.groupBy("address.file")
    file_offsets = saved(
        per_file.agg(F.min(offset).alias("shift"), F.max(offset).alias("highest"))
    )
    if not file_offsets.filter("(shift = highest) IS NOT TRUE").isEmpty():
        return None
    flattened = df.select("*", "address.*")
    joined = lookup(
        flattened, broadcast_if_small(file_offsets.drop("highest")), ["file"]
    )
    checked_offset = coalesce("shift", raise_error(_CHANGED_FILES_ERROR))
    return joined.withColumn("row_no", col("index") + checked_offset)

"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    concat,
    explode,
    format_string,
    lit,
    lpad,
    octet_length,
    raise_error,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from lastro.operators.keyed import fits_broadcast
from lastro.session import saved

# Sentinel that replaces null ids in orderings so that those rows sort last.
MAX_ID = 2**63 - 1

_CHANGED_INPUT_ERROR = (
    "Input row %s differs between two reads. If a column depends on the clock or on chance, "
    "write the input out first or add that column afterwards"
)


class AliasedFrame:
    """Wraps a DataFrame with positional column aliases to avoid collisions with internal columns.

    An operator transforms `rows`, accesses input columns as `frame["text"]`, and recovers the
    original columns with `restore` or `join_back`. The columns in `keep` are not renamed.
    """

    def __init__(self, rows: DataFrame, keep: Sequence[str] = ()) -> None:
        names = rows.columns
        self._given = {
            name if name in keep and name not in names[:i] else f"_given_{i}": name
            for i, name in enumerate(names)
        }
        self.rows = rows.toDF(*self._given)

    def __getitem__(self, name: str) -> Column:
        """Return the first column with this name, falling back to a case-insensitive match."""
        for normalize in (str, str.lower):
            for alias, original in self._given.items():
                if normalize(original) == normalize(name):
                    return F.col(alias)
        raise ValueError(f"The input lacks the column {name}")

    @property
    def doc_id(self) -> Column:
        return self["doc_id"].cast("long")

    @property
    def text(self) -> Column:
        return self["text"].cast("string")

    @property
    def row_key(self) -> Column:
        """A 128-bit fingerprint of all columns. Unlike an id, only duplicate rows share it."""
        cols = [F.col(alias).cast("string") for alias in self._given]
        cols += [col.isNull() for col in cols]
        hashes = (lpad(F.hex(xxhash64(lit(seed), *cols)), 16, "0") for seed in (1, 2))
        return concat(*hashes).alias("row_key")

    def without(self, name: str) -> AliasedFrame:
        """Return a copy with the named column dropped. The other columns keep their aliases."""
        result = copy(self)
        result._given = {
            k: original
            for k, original in self._given.items()
            if original.lower() != name
        }
        result.rows = self.rows.select(*result._given)
        return result

    def restore(self, rows: DataFrame, *result_cols: str) -> DataFrame:
        """Select the original columns, then `result_cols`, which replace any of the same name."""
        replaced = {name.lower() for name in result_cols}
        retained = [
            (alias, name)
            for alias, name in self._given.items()
            if name.lower() not in replaced
        ]
        return rows.select(
            *(F.col(alias).alias(name) for alias, name in retained), *result_cols
        )

    def join_back(self, results: DataFrame) -> DataFrame:
        """Join the original columns onto narrow `results`, using `row_key` as the join key.

        The wide rows are deduplicated and then shuffled once. This reads the input a second
        time, so the job fails if it has changed between reads.
        """
        # As a plain column, the key would make the optimizer infer a constraint for every subset
        # of the aliased columns. It infers no constraints from a generator's output.
        key = explode(array(self.row_key)).alias("row_key")
        deduplicated = self.rows.select(key, "*").dropDuplicates(["row_key"])
        result_cols = (name for name in results.columns if name != "row_key")
        joined = results.join(
            deduplicated.withColumn("_found", lit(True)), "row_key", "left"
        )
        changed_error = raise_error(format_string(_CHANGED_INPUT_ERROR, "row_key"))
        return self.restore(
            joined.filter(coalesce("_found", changed_error)), *result_cols
        )


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256 digest truncated to 16 bytes, treating null as an empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def text_bytes(text: Column) -> Column:
    """Return the text's length in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure `rows` and add a broadcast hint if they fit. Otherwise joins shuffle them."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def join_wide_rows(wide: DataFrame, narrow: DataFrame, key: str) -> DataFrame:
    """Deduplicate `wide` on `key`, keeping an arbitrary row, and inner join it with `narrow`.

    If the keys of `narrow` fit in a broadcast, a semi-join drops unmatched rows before the shuffle.
    """
    keys = narrow.select(key)
    if fits_broadcast(keys):
        wide = wide.join(broadcast(keys), key, "left_semi")
    return wide.dropDuplicates([key]).join(narrow, key)


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a global exclusive prefix sum column for each entry in `amounts`.

    Rows are range-partitioned on `order_by`, so a skewed leading key spans many tasks. Only the
    totals, one row per partition, are combined in a single task and broadcast.
    """
    partitioned = saved(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )

    def sum_preceding(amount: Column | str, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(preceding), lit(0))

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(v).alias(k) for k, v in amounts.items())
    )
    offsets = totals.select(
        "_range",
        *(
            sum_preceding(k, Window.orderBy("_range")).alias(f"_base_{k}")
            for k in amounts
        ),
    )
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    return partitioned.join(broadcast(offsets), "_range").select(
        *rows.columns,
        *(
            (F.col(f"_base_{k}") + sum_preceding(v, range_window)).alias(k)
            for k, v in amounts.items()
        ),
    )

"""Determine which files commit to a keyed table, treating each as a transaction in `file_id` order.

An upsert always commits. An insert commits unless one of its keys already exists, which depends on
which earlier files committed. Only inserts that conflict on the same new key must be processed
sequentially. All other files are resolved in bulk with joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from lastro.operators.keyed import lookup, union_all, with_group_totals
from lastro.operators.ordered import OrderedGroups
from lastro.session import saved

COMMITTED = "committed"

# Maximum conflicting files per owner that a task resolves in one pass. Later passes do the rest.
FILES_PER_PASS = 200


def build_transaction_log(
    files: DataFrame, rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `files` with their `outcome`, `rows_inserted`, `rows_updated` and `rows_after`.

    Each file has a `file_id`, an owner in the first column of `key`, `is_insert`, and a `fault`
    that becomes its outcome if not null. Otherwise, an insert fails with 'repeated_key' if its
    `rows` contain duplicate keys, or else with 'key_exists' if a key is in `stored` or was written
    by an earlier committed file. Counts are of distinct keys, and `rows_after` is the owner's total
    after the file is processed.
    """
    key, owner_col = list(key), key[0]
    file_keys = saved(
        rows.groupBy("file_id", *key)
        .agg((count("*") > 1).alias("is_repeated"))
        .transform(lookup, stored.select(*key, lit(True).alias("is_stored")), key)
    )
    inserts = files.filter("is_insert").select("file_id")
    duplicate_keys = file_keys.filter("is_repeated").join(
        inserts, "file_id", "left_semi"
    )
    checked_files = saved(_with_fault(files, duplicate_keys, "repeated_key"))

    valid_keys = file_keys.join(
        checked_files.filter("fault IS NULL").select("file_id", "is_insert"), "file_id"
    )
    first_upsert = F.min(when(~col("is_insert"), col("file_id")))
    insert_keys = with_group_totals(valid_keys, key, first_upsert=first_upsert).filter(
        "is_insert"
    )
    blocked_files = saved(
        insert_keys.filter("is_stored OR first_upsert < file_id").select("file_id")
    )
    pending_keys = (
        valid_keys.filter("is_insert")
        .join(blocked_files, "file_id", "left_anti")
        .select("file_id", *key)
    )
    failed_files = union_all(
        [blocked_files, *_find_conflicting_files(pending_keys, key)]
    )

    committed_keys = valid_keys.join(failed_files, "file_id", "left_anti")
    is_new = col("is_stored").isNull() & (col("file_id") == col("first_file"))
    counts = (
        with_group_totals(committed_keys, key, first_file=F.min("file_id"))
        .groupBy("file_id")
        .agg(
            count_if(is_new).alias("rows_inserted"),
            count_if(~is_new).alias("rows_updated"),
        )
    )
    outcomes = _with_fault(checked_files, failed_files, "key_exists").withColumnRenamed(
        "fault", "outcome"
    )
    defaults = {"outcome": COMMITTED, "rows_inserted": 0, "rows_updated": 0}
    log = outcomes.join(counts, "file_id", "left").fillna(defaults)

    ordered_log = OrderedGroups.by_row_count(
        log, [owner_col], ["file_id"], sized_by=checked_files
    )
    running_totals = ordered_log.running_sum(rows_after=col("rows_inserted")).rows
    with_stored_count = lookup(
        running_totals, stored.groupBy(owner_col).count(), [owner_col]
    )
    return with_stored_count.selectExpr(
        *log.columns, "rows_after + coalesce(count, 0) AS rows_after"
    )


def _with_fault(files: DataFrame, failed_files: DataFrame, fault: str) -> DataFrame:
    """Set `fault` on the files listed in `failed_files`, preserving any existing fault."""
    faults = failed_files.select("file_id", lit(fault).alias("_fault")).distinct()
    joined = files.join(faults, "file_id", "left")
    return joined.withColumn("fault", coalesce("fault", "_fault")).drop("_fault")


def _find_conflicting_files(file_keys: DataFrame, key: list[str]) -> list[DataFrame]:
    """Find files that share a key with an earlier accepted file. Each file commits atomically.

    Each pass accepts files that are the earliest for all their keys, plus those that succeed when
    an owner's earliest files are processed sequentially. Files that conflict with an accepted file
    are rejected and excluded from later passes.
    """
    owner_col, rejected = key[0], []
    while True:
        with_counts = with_group_totals(
            file_keys, key, first=F.min("file_id"), rivals=count("*")
        )
        conflicts = saved(with_counts.filter("rivals > 1"))
        if conflicts.isEmpty():
            return rejected
        per_file = conflicts.groupBy(owner_col, "file_id").agg(
            collect_list(struct(*key)).alias("keys"),
            bool_and(col("first") == col("file_id")).alias("is_first"),
        )
        file_rank = row_number().over(Window.partitionBy(owner_col).orderBy("file_id"))
        batch = per_file.withColumn("turn", file_rank).filter(
            col("turn") <= FILES_PER_PASS
        )
        # Serialize keys to strings so they can be compared using a hash set.
        file = struct("file_id", transform("keys", lambda k: to_json(k)).alias("keys"))
        accepted_id = explode(_accepted_file_ids(sort_array(collect_list(file)))).alias(
            "file_id"
        )
        accepted = union_all(
            [batch.groupBy(owner_col).agg(accepted_id), per_file.filter("is_first")]
        )

        accepted_keys = conflicts.join(
            accepted.select("file_id"), "file_id", "left_semi"
        )
        resolved = lookup(
            conflicts, accepted_keys.selectExpr(*key, "file_id AS winner"), key, "inner"
        )
        rejected.append(
            saved(resolved.filter("file_id != winner").select("file_id").distinct())
        )
        file_keys = conflicts.join(rejected[-1], "file_id", "left_anti").select(
            "file_id", *key
        )


def _accepted_file_ids(files: Column) -> Column:
    """Return the IDs in a (file_id, keys) array that share no key with an earlier accepted file."""

    def accept_if_disjoint(acc: Column, file: Column) -> Column:
        ids = array_append(acc["ids"], file["file_id"]).alias("ids")
        updated = struct(ids, concat(acc["keys"], file["keys"]).alias("keys"))
        return when(arrays_overlap(acc["keys"], file["keys"]), acc).otherwise(updated)

    initial = struct(array(), array()).cast(
        "struct<ids: array<long>, keys: array<string>>"
    )
    return aggregate(files, initial, accept_if_disjoint)["ids"]

"""Apply uploaded swap files to the swap table, one atomic transaction per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lastro import schemas
from lastro.jobs.swaps import CORRECTION_ORIGIN, MANUAL_ORIGIN
from lastro.operators.exchanges import manual
from lastro.operators.keyed import union_all
from lastro.operators.transactions import COMMITTED, build_transaction_log
from lastro.schemas import FILE_ORDER
from lastro.session import run_in_parallel, intermediates, saved
from lastro.sources.layouts import CORRECTED_SWAPS, HAND_SWAPS
from lastro.sources.uploads import find_rejected_uploads, parse_uploads
from lastro.sources.warehouse import Warehouse

# The layout, validator and swap origin for each file type.
_UPLOAD_TYPES = (
    (HAND_SWAPS, manual.check_hand_swaps, MANUAL_ORIGIN),
    (CORRECTED_SWAPS, manual.type_corrections, CORRECTION_ORIGIN),
)
_LABEL_PREFIX = "files_"
_UNCOMMITTED = "uncommitted_files"


def apply_files(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert manual swap files, upsert correction files, and return the transaction log.

    Files already in the log are skipped, so a failed file must be re-uploaded to retry it. The log
    is written ahead of the swaps, and each run first replays any batch left by an interrupted run.
    Uncommitted files are quarantined in full in `uncommitted_files`.
    """
    log = warehouse.table(schemas.FILE_TRANSACTIONS)
    table = warehouse.table(schemas.SWAPS)
    if table.spec.key[0] != "user_id":
        raise ValueError(
            f"Files belong to users, so the key of {table.spec.name} must begin so"
        )
    files = uploads.filter(
        col("kind").isin(*(layout.kind for layout, _, _ in _UPLOAD_TYPES))
    )

    with intermediates(warehouse.spark):
        labels = [
            write.label
            for write in log.versions.published()
            if write.label.startswith(_LABEL_PREFIX)
        ]
        if labels and not warehouse.quarantine(
            _UNCOMMITTED
        ).versions.published().labelled(labels[-1]):
            _apply_log_batch(files, _parse_swaps(files), warehouse, labels[-1])

        pending = saved(
            files.join(log.read().select("file_id"), "file_id", "left_anti")
        )
        if pending.isEmpty():
            return log.read()
        classified, swaps, existing = run_in_parallel(
            warehouse.spark,
            lambda: saved(_classify_files(pending)),
            lambda: saved(_parse_swaps(pending)),
            lambda: table.read_matching(pending.select("user_id")),
        )
        label = f"{_LABEL_PREFIX}{log.version + 1}"
        log_entries = saved(
            build_transaction_log(classified, swaps, existing, table.spec.key)
        )
        log.append(warehouse.stamp(log_entries), label)
        _apply_log_batch(pending, swaps, warehouse, label)
    return log.read()


def _parse_swaps(files: DataFrame) -> DataFrame:
    return union_all(
        validate(parse_uploads(files, layout)).accepted.withColumn(
            "origin", lit(origin)
        )
        for layout, validate, origin in _UPLOAD_TYPES
    )


def _classify_files(files: DataFrame) -> DataFrame:
    """Return each file with an `is_insert` flag, and a `fault` if it cannot be fully parsed."""
    faults = union_all(
        rejected.select("file_id", lit(fault).alias("fault"))
        for layout, validate, _ in _UPLOAD_TYPES
        for fault, rejected in (
            ("refused", find_rejected_uploads(files, layout)),
            ("bad_row", validate(parse_uploads(files, layout)).rejected),
        )
    )
    is_insert = (col("kind") == HAND_SWAPS.kind).alias("is_insert")
    file_metadata = files.select("file_id", "user_id", "kind", is_insert)
    return file_metadata.join(faults.distinct(), "file_id", "left")


def _apply_log_batch(
    files: DataFrame, swaps: DataFrame, warehouse: Warehouse, label: str
) -> None:
    """Apply one log batch. The quarantine is written last because its labels never expire."""
    log_entries = (
        warehouse.table(schemas.FILE_TRANSACTIONS).finished_load(label).loaded()
    )
    is_committed = col("outcome") == COMMITTED
    committed = log_entries.filter(is_committed).select("file_id", "processed_at")
    table = warehouse.table(schemas.SWAPS)
    table.upsert(swaps.join(committed, "file_id"), order=FILE_ORDER, label=label)
    failed = files.join(
        log_entries.filter(~is_committed).select("file_id", "outcome"), "file_id"
    )
    warehouse.quarantine(_UNCOMMITTED).append(failed, label)

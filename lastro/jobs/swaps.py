"""Jobs that ingest swaps and deposits from sources other than the main exchange's ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from lastro import schemas
from lastro.jobs.ledger import LEDGER_ORIGIN
from lastro.jobs.uploads import process_uploads, report_refused, typed_uploads
from lastro.operators.exchanges import entries, events, fills, manual
from lastro.operators.validation import ValidationResult
from lastro.session import checkpointed, run_in_parallel, intermediates, saved
from lastro.sources import layouts
from lastro.sources.tables import LoadResult
from lastro.sources.uploads import parse_uploads
from lastro.sources.warehouse import Warehouse

CORRECTION_ORIGIN = "correction"
MANUAL_ORIGIN = "hand"


def bootstrap_swaps(swaps: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the swap table from previously loaded `swaps` if it does not exist."""
    warehouse.table(schemas.SWAPS).start_from(
        lambda: swaps.withColumn("origin", lit("stored"))
    )


def bootstrap_reviewed_keys(keys: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the reviewed events table from previously recorded `keys` if it does not exist."""
    warehouse.table(schemas.REVIEWED_KEYS).start_from(lambda: keys)


def load_fill_report(
    report: DataFrame,
    warehouse: Warehouse,
    sales_by_instrument: bool = False,
    label: str = "",
) -> LoadResult:
    """Append the swaps from a fill report. Pass a `label` to make the load idempotent."""
    valid_fills, rejected = fills.check_fills(report)
    swaps = warehouse.stamp(fills.fill_swaps(valid_fills, sales_by_instrument))
    load_result, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table(schemas.FILL_SWAPS).append(swaps, label),
        lambda: warehouse.quarantine("fill_report_rows").replace(rejected),
    )
    return load_result


def load_deposit_postings(
    files: DataFrame, warehouse: Warehouse, label: str = ""
) -> LoadResult:
    """Append the deposits from account postings. Pass a `label` to make the load idempotent."""
    table = warehouse.table(schemas.POSTED_DEPOSITS)
    return process_uploads(
        files,
        layouts.DEPOSIT_POSTINGS,
        fills.check_postings,
        lambda deposits: table.append(warehouse.stamp(deposits), label),
        warehouse,
    )


def insert_manual_swaps(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert manual swaps whose key does not exist yet; return all of them with an `outcome`."""

    def insert(valid_swaps: DataFrame) -> DataFrame:
        existing = warehouse.table(schemas.SWAPS).read_matching(
            valid_swaps.select(*schemas.EVENT_KEY)
        )
        classified = checkpointed(manual.with_insert_outcome(valid_swaps, existing))
        is_new = col("outcome") == "inserted"
        conflicts = classified.filter(~is_new).withColumnRenamed("outcome", "reason")
        run_in_parallel(
            warehouse.spark,
            lambda: _upsert_swaps(classified.filter(is_new), MANUAL_ORIGIN, warehouse),
            lambda: warehouse.quarantine("hand_swaps_conflicts").replace(conflicts),
        )
        return classified

    return process_uploads(
        files, layouts.HAND_SWAPS, manual.check_hand_swaps, insert, warehouse
    )


def apply_corrections(files: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Upsert manually corrected swaps, overwriting all stored values of each matching event."""
    return process_uploads(
        files,
        layouts.CORRECTED_SWAPS,
        manual.check_corrections,
        lambda swaps: _upsert_swaps(swaps, CORRECTION_ORIGIN, warehouse),
        warehouse,
    )


def append_reviewed_keys(
    files: DataFrame, warehouse: Warehouse, label: str = ""
) -> LoadResult:
    """Mark the events in uploaded ID lists as reviewed, removing them from the review queue."""
    keys = warehouse.stamp(
        manual.reviewed_ids(parse_uploads(files, layouts.REVIEWED_IDS))
    )
    load_result, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table(schemas.REVIEWED_KEYS).append(keys, label),
        lambda: report_refused(files, layouts.REVIEWED_IDS, warehouse),
    )
    return load_result


def validate_corrections(files: DataFrame, warehouse: Warehouse) -> ValidationResult:
    """Write corrections that are valid for the swap table; quarantine those with `violations`."""
    is_valid = size("violations") == 0
    with intermediates(warehouse.spark):
        rows = saved(
            manual.with_swap_violations(parse_uploads(files, layouts.CORRECTED_SWAPS))
        )
        valid, invalid, _ = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.dataset("sound_corrections").replace(
                rows.filter(is_valid).drop("violations")
            ),
            lambda: warehouse.quarantine("violating_corrections").replace(
                rows.filter(~is_valid)
            ),
            lambda: report_refused(files, layouts.CORRECTED_SWAPS, warehouse),
        )
    return ValidationResult(valid, invalid)


def consolidate_swaps(
    existing: DataFrame,
    ledger: DataFrame,
    report: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Rebuild the swap table from all sources and return it.

    Corrections take precedence, so reloading the ledger never reverts one. Fills and manual swaps
    are used only for events missing from the higher-priority sources.
    """
    corrections = manual.check_corrections(
        parse_uploads(files, layouts.CORRECTED_SWAPS)
    )
    manual_swaps = manual.check_hand_swaps(parse_uploads(files, layouts.HAND_SWAPS))
    table = warehouse.table(schemas.SWAPS)
    with intermediates(warehouse.spark):
        # Materialize these so that sampling for the table's key ranges does not recompute them.
        ledger_swaps, order_swaps = run_in_parallel(
            warehouse.spark,
            lambda: saved(
                events.entries_to_swaps(
                    entries.get_valid_entries(ledger, *events.SWAP_SOURCE_OPERATIONS)
                )
            ),
            lambda: saved(fills.fill_swaps(fills.check_fills(report).accepted)),
        )
        fill_swaps = fills.check_unique_events(order_swaps)
        swaps = manual.strongest_swaps(
            {
                CORRECTION_ORIGIN: warehouse.stamp(corrections.accepted),
                LEDGER_ORIGIN: warehouse.stamp(ledger_swaps),
                "stored": existing,
                "fills": warehouse.stamp(fill_swaps.accepted),
                MANUAL_ORIGIN: warehouse.stamp(
                    manual.first_hand_swaps(manual_swaps.accepted)
                ),
            }
        )
        run_in_parallel(
            warehouse.spark,
            lambda: table.replace(swaps, dealt=True),
            lambda: warehouse.quarantine("fill_swaps_sharing_a_key").replace(
                fill_swaps.rejected
            ),
        )
    return table.read()


def quarantine_swap_sources(
    ledger: DataFrame, report: DataFrame, files: DataFrame, warehouse: Warehouse
) -> None:
    """Quarantine the rows and files that `consolidate_swaps` cannot parse."""
    upload_types = (
        (layouts.CORRECTED_SWAPS, manual.type_corrections),
        (layouts.HAND_SWAPS, manual.check_hand_swaps),
    )
    rejects = {
        "invalid_entries": entries.validate_entries(ledger).rejected,
        "fill_report_rows": fills.check_fills(report).rejected,
    }
    run_in_parallel(
        warehouse.spark,
        *(
            partial(warehouse.quarantine(name).replace, rows)
            for name, rows in rejects.items()
        ),
        *(
            partial(typed_uploads, files, *upload_type, warehouse)
            for upload_type in upload_types
        ),
    )


def _upsert_swaps(swaps: DataFrame, origin: str, warehouse: Warehouse) -> LoadResult:
    rows = warehouse.stamp(swaps.withColumn("origin", lit(origin)))
    return warehouse.table(schemas.SWAPS).upsert(rows)

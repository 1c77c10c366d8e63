"""Loading swaps and deposits from other exchanges and manual entry, and consolidating swaps.

The append plans are not idempotent: a rerun duplicates rows unless both runs pass the same `label`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from lastro import schemas
from lastro.jobs import swaps as jobs
from lastro.jobs.transactions import apply_files
from lastro.schemas import EVENT_KEY, FILE_ORDER, SWAP_COLUMNS
from lastro.session import run_in_parallel
from lastro.sources.inputs import Inputs
from lastro.sources.tables import LoadResult
from lastro.sources.warehouse import Warehouse


def _append_reviewed_keys(
    inputs: Inputs, warehouse: Warehouse, label: str = ""
) -> LoadResult:
    jobs.bootstrap_reviewed_keys(inputs.inspected_keys, warehouse)
    return jobs.append_reviewed_keys(inputs.export_files, warehouse, label)


def _apply_swap_corrections(inputs: Inputs, warehouse: Warehouse) -> LoadResult:
    jobs.bootstrap_swaps(inputs.crypto_swaps, warehouse)
    return jobs.apply_corrections(inputs.export_files, warehouse)


def fill_report_swaps(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_by_instrument: bool = False,
    label: str = "",
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Aggregate the second exchange's fills into one swap per order; append and return them."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    load = jobs.load_fill_report(
        inputs.fill_reports, warehouse, sales_by_instrument, label
    )
    return load.loaded().select(*SWAP_COLUMNS)


def posting_deposits(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = "",
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Convert the second exchange's account postings to deposits; append and return them."""
    files = Inputs(spark, data_dir).export_files
    load = jobs.load_deposit_postings(
        files, Warehouse(spark, output_dir, load_time), label
    )
    return load.loaded().drop("processed_at")


def hand_swap_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Insert manual swaps without overwriting existing rows and return each swap's outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    jobs.bootstrap_swaps(inputs.crypto_swaps, warehouse)
    return jobs.insert_manual_swaps(inputs.export_files, warehouse)


def swap_constraint_violations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate uploaded corrections against the swap schema and key; return every violation."""
    files = Inputs(spark, data_dir).export_files
    rejected = jobs.validate_corrections(files, Warehouse(spark, output_dir)).rejected
    violations = rejected.select(*FILE_ORDER, "user_id", inline("violations"))
    return violations.select(*FILE_ORDER, "column_name", "user_id", "violation")


def reviewed_keys_append(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = "",
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append newly reviewed event IDs and return the full reviewed-keys table."""
    load = _append_reviewed_keys(
        Inputs(spark, data_dir), Warehouse(spark, output_dir, load_time), label
    )
    return load.after().drop("processed_at")


def apply_manual_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Upsert manually corrected swaps, record the reviewed IDs and return the swap table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    swaps_load, keys_load = run_in_parallel(
        spark,
        lambda: _apply_swap_corrections(inputs, warehouse),
        lambda: _append_reviewed_keys(inputs, warehouse),
    )
    reviewed_keys = (
        keys_load.after().select(*EVENT_KEY, lit(True).alias("reviewed")).distinct()
    )
    swaps = swaps_load.with_actions().select(*SWAP_COLUMNS, "action")
    return swaps.join(reviewed_keys, list(EVENT_KEY), "left").fillna(
        False, ["reviewed"]
    )


def transactional_file_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Apply each file of manual or corrected swaps atomically and return the log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    jobs.bootstrap_swaps(inputs.crypto_swaps, warehouse)
    return apply_files(inputs.export_files, warehouse).drop("processed_at")


def all_exchange_swaps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Update the swap table from all sources and return it with each row's origin."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, load_time)
    stored_swaps = warehouse.table(schemas.SWAPS).read_or(inputs.crypto_swaps)
    swaps = jobs.consolidate_swaps(
        stored_swaps,
        inputs.ledger_entries,
        inputs.fill_reports,
        inputs.export_files,
        warehouse,
    )
    return swaps.drop("processed_at")

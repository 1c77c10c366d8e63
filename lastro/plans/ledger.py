"""Plans that normalise, load and audit the main exchange's ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lastro import schemas
from lastro.jobs import ledger as jobs
from lastro.jobs import refresh
from lastro.jobs.uploads import report_refused
from lastro.markets import BRL
from lastro.operators.exchanges import entries, events, reconciliation, routing
from lastro.operators.exchanges.entries import CONTENT_COLUMNS
from lastro.operators.exchanges.withdrawals import check_withdrawals
from lastro.operators.keyed import union_all
from lastro.schemas import EVENT_KEY, FILE_ORDER
from lastro.session import checkpointed
from lastro.sources import layouts
from lastro.sources.inputs import Inputs
from lastro.sources.uploads import numbered_upload_rows, parse_uploads
from lastro.sources.warehouse import Warehouse

_ENTRY_COLUMNS = ("line_id", *EVENT_KEY, "event_date", *CONTENT_COLUMNS)


def _read_valid_entries(
    spark: SparkSession, data_dir: str, *operations: str
) -> DataFrame:
    return entries.get_valid_entries(
        Inputs(spark, data_dir).ledger_entries, *operations
    )


def _read_event_summaries(
    spark: SparkSession, data_dir: str, *operations: str
) -> DataFrame:
    return events.summarize_events(_read_valid_entries(spark, data_dir, *operations))


def _read_unresolved_entries(
    spark: SparkSession, data_dir: str, bucket: str, *operations: str
) -> DataFrame:
    review_cases = routing.review_cases(
        _read_valid_entries(spark, data_dir, *operations)
    )
    return routing.deduplicate_review_entries(
        routing.split_buckets(review_cases)[bucket]
    ).select(*_ENTRY_COLUMNS)


def _read_inspected_keys(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    return warehouse.table(schemas.REVIEWED_KEYS).read_or(inputs.inspected_keys)


def ledger_csv_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse ledger exports in any column order into one typed table, numbering entries per user."""
    files = Inputs(spark, data_dir).export_files
    report_refused(files, layouts.LEDGER, Warehouse(spark, output_dir))
    parsed = entries.parse_entries(numbered_upload_rows(files, layouts.LEDGER))
    return parsed.withColumn("coin_change", col("change")).select(
        *FILE_ORDER, "user_id", "entry_no", "utc_time", "event_date", *CONTENT_COLUMNS
    )


def ledger_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected entries separately, log rejection reasons and return the rejects."""
    raw_entries = Inputs(spark, data_dir).ledger_entries
    rejected = jobs.validate_ledger(raw_entries, Warehouse(spark, output_dir)).rejected
    jobs.count_rejection_reasons(rejected)
    return rejected.select(
        "line_id", "user_id", "export_file", "utc_time", "coin_change", "reason"
    )


def overlapping_export_dedup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate ledger entries across overlapping exports, then write and return the result."""
    deduplicated = entries.deduplicate_overlapping_exports(
        _read_valid_entries(spark, data_dir)
    )
    dataset = Warehouse(spark, output_dir).dataset("deduplicated_entries")
    return dataset.replace(
        deduplicated.withColumnRenamed("event_id", "utc_time")
    ).select(
        "line_id",
        "user_id",
        "utc_time",
        "operation",
        "coin",
        "coin_change",
        "export_file",
        "dropped_copies",
    )


def ledger_routing(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Route every valid entry to one of ten buckets, each written to its own directory."""
    raw_entries = Inputs(spark, data_dir).ledger_entries
    routed = jobs.route_ledger(raw_entries, Warehouse(spark, output_dir)).accepted
    return routed.select("line_id", *EVENT_KEY, "bucket")


def ledger_coverage_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Audit each export's lines by outcome: invalid, resolved, pending review or missing."""
    return jobs.audit_ledger(
        Inputs(spark, data_dir).ledger_entries, Warehouse(spark, output_dir)
    )


def ledger_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each swap from the two or three ledger legs timestamped in the same second."""
    return events.build_account_swaps(
        _read_event_summaries(spark, data_dir, *entries.SWAP_OPERATIONS)
    )


def ledger_converts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a swap from the two legs of each instant conversion."""
    return events.build_convert_swaps(
        _read_event_summaries(spark, data_dir, entries.CONVERT)
    )


def ledger_airdrops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airdrop as a zero-cost swap, including airdrops that share a timestamp."""
    return events.build_airdrop_swaps(
        _read_valid_entries(spark, data_dir, entries.AIRDROP)
    )


def unified_swaps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Select one swap to store per event, and quarantine swaps with a missing leg."""
    summaries = checkpointed(
        _read_event_summaries(spark, data_dir, *events.SWAP_SOURCE_OPERATIONS)
    )
    jobs.quarantine_incomplete_swaps(summaries, Warehouse(spark, output_dir))
    return events.unified_swaps(summaries)


def ledger_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staking and savings rewards as one earning record per event."""
    return events.entries_to_earnings(
        _read_valid_entries(spark, data_dir, *entries.REWARD_OPERATIONS)
    )


def ledger_fiat_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return BRL deposits as one record per event."""
    return events.entries_to_deposits(
        _read_valid_entries(spark, data_dir, entries.DEPOSIT)
    )


def ledger_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flexible savings subscriptions. They do not affect balances and are not stored."""
    return _read_valid_entries(spark, data_dir, entries.SUBSCRIPTION).select(
        *_ENTRY_COLUMNS
    )


def ledger_withdraw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger withdrawal entries. The withdrawal table is loaded from separate exports."""
    return _read_valid_entries(spark, data_dir, entries.WITHDRAW).select(
        *_ENTRY_COLUMNS
    )


def unresolved_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct swap legs that do not form a valid swap, regardless of review status."""
    return _read_unresolved_entries(
        spark, data_dir, routing.UNRESOLVED_SWAPS, *entries.SWAP_OPERATIONS
    )


def unresolved_converts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion legs that do not form a pair, regardless of review status."""
    return _read_unresolved_entries(
        spark, data_dir, routing.UNRESOLVED_CONVERTS, entries.CONVERT
    )


def unclaimed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries from events that match no routing rule, regardless of review status."""
    return _read_unresolved_entries(spark, data_dir, routing.UNCLAIMED)


def review_queue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export and return unresolved entries that have not been reviewed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    review_cases = routing.review_cases(_read_valid_entries(spark, data_dir))
    return jobs.export_review_queue(
        review_cases, _read_inspected_keys(inputs, warehouse), warehouse
    )


def split_fill_resolution(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Propose and export swaps for review cases that are partial fills of a single order."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    review_cases = routing.review_cases(
        _read_valid_entries(spark, data_dir, *entries.SWAP_OPERATIONS)
    )
    return jobs.export_split_fills(
        review_cases, _read_inspected_keys(inputs, warehouse), warehouse
    )


def withdrawal_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the withdrawal exports and return the withdrawal table."""
    files = Inputs(spark, data_dir).export_files
    load = jobs.load_withdrawals(files, Warehouse(spark, output_dir, load_time))
    return load.after().drop("processed_at")


def ledger_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load swaps, earnings, deposits and withdrawals, and return their rows in a common schema."""
    columns_by_table = {
        schemas.SWAPS: ("swap_date", "received_currency", "received_amount"),
        schemas.EARNINGS: ("earning_date", "currency", "earning_amount"),
        schemas.BRL_DEPOSITS: ("deposit_date", lit(BRL), "value_brl"),
        schemas.WITHDRAWS: ("withdraw_date", "currency_amount", "amount"),
    }
    loads = refresh.load_ledger(
        Inputs(spark, data_dir), Warehouse(spark, output_dir, load_time)
    )
    return union_all(
        load.with_actions()
        .select(
            lit(load.table.spec.name),
            *EVENT_KEY,
            *columns_by_table[load.table.spec],
            "action",
        )
        .toDF("table_name", *EVENT_KEY, "event_date", "currency", "amount", "action")
        for load in loads
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw ledger movements against the normalised tables, per user and coin."""
    return reconciliation.reconcile_coins(_read_valid_entries(spark, data_dir))


def withdrawal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger's withdrawal entries against the separate withdrawal exports."""
    export_rows = parse_uploads(
        Inputs(spark, data_dir).export_files, layouts.WITHDRAWALS
    )
    withdrawals = check_withdrawals(export_rows).accepted
    ledger_withdrawals = _read_valid_entries(spark, data_dir, entries.WITHDRAW)
    return reconciliation.reconcile_withdrawals(ledger_withdrawals, withdrawals)

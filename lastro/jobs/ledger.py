"""Jobs that process the main exchange's ledger and withdrawal exports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from lastro import schemas
from lastro.functions.parsing import day_of_time
from lastro.jobs.uploads import process_uploads
from lastro.operators.exchanges import entries, events, manual, routing, withdrawals
from lastro.operators.validation import ValidationResult
from lastro.schemas import EVENT_KEY, TableSpec
from lastro.session import (
    checkpointed,
    run_in_parallel,
    intermediates,
    saved,
    unsorted_folders,
)
from lastro.sources import layouts
from lastro.sources.tables import LoadResult
from lastro.sources.uploads import pack_uploads
from lastro.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LEDGER_ORIGIN = "ledger"


def parse_and_write_ledger(
    raw: DataFrame, write: Callable[..., DataFrame] = saved
) -> ValidationResult:
    """Eagerly parse and write the raw ledger in one pass; return the valid and invalid entries.

    The output is partitioned by `is_valid`, so reading one partition does not scan the other.
    """
    parsed = entries.parse_entries(raw).withColumn("is_valid", col("reason").isNull())
    with unsorted_folders(raw.sparkSession):
        written = write(parsed, partition_by=["is_valid"])
    valid, invalid = (
        written.filter(cond).drop("is_valid") for cond in ("is_valid", "NOT is_valid")
    )
    return ValidationResult(
        entries.split_entries(valid).accepted, entries.split_entries(invalid).rejected
    )


def validate_ledger(raw: DataFrame, warehouse: Warehouse) -> ValidationResult:
    """Write typed valid entries and raw invalid entries to separate directories; return both."""
    valid, invalid = parse_and_write_ledger(
        raw, warehouse.dataset("checked_entries").replace
    )
    return ValidationResult(valid, _quarantine_entries(invalid, warehouse))


def count_rejection_reasons(rejected: DataFrame) -> dict[str, int]:
    """Log and return rejected entry counts by reason, a low-cardinality column."""
    counts = dict(sorted(rejected.groupBy("reason").count().collect()))
    log.info("Invalid ledger entries by reason: %s", counts)
    return counts


def route_ledger(raw: DataFrame, warehouse: Warehouse) -> ValidationResult:
    """Write entries partitioned by routing bucket; return the routed and invalid entries.

    Raises `CoverageError` if the written buckets do not contain exactly the ledger's events.
    """
    observation = Observation()
    dataset = warehouse.dataset("routed_entries")
    with intermediates(warehouse.spark):
        valid, invalid = parse_and_write_ledger(
            raw.observe(observation, count("*").alias("lines"))
        )
        classified = routing.route_entries(valid)
        routed, quarantined = run_in_parallel(
            warehouse.spark,
            lambda: dataset.replace(classified, ["bucket"], routing.verify_coverage),
            lambda: _quarantine_entries(invalid, warehouse),
        )
    routing.verify_line_count(observation.get["lines"], routed, quarantined)
    return ValidationResult(routed, quarantined)


def audit_ledger(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Reconcile line counts for each export file and quarantine entries with no bucket."""
    routed, invalid = route_ledger(raw, warehouse)
    warehouse.quarantine("lost_entries").replace(routed.filter(col("bucket").isNull()))
    return routing.compute_coverage_by_file(routed, invalid)


def export_review_queue(
    routed: DataFrame, reviewed_keys: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the CSV export of the review queue and return the queue."""
    queue = checkpointed(routing.review_queue(routed, reviewed_keys))
    export = warehouse.export("review_queue")
    row_count = export.replace(queue.sortWithinPartitions(*EVENT_KEY, "line_id"))
    log.info("%d ledger entries await review in %s", row_count, export.path)
    return queue


def export_split_fills(
    routed: DataFrame, reviewed_keys: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Export proposed swaps as uploadable per-user correction files; return the proposals."""
    proposals = checkpointed(routing.propose_split_fill_swaps(routed, reviewed_keys))
    files = pack_uploads(
        manual.as_correction_rows(proposals),
        layouts.CORRECTED_SWAPS,
        order="id",
        segment=day_of_time(col("id")),
    )
    warehouse.dataset("split_fill_files").replace(files)
    return proposals


def quarantine_incomplete_swaps(summaries: DataFrame, warehouse: Warehouse) -> None:
    warehouse.quarantine("incomplete_swaps").replace(events.incomplete_swaps(summaries))


def load_withdrawals(
    files: DataFrame, warehouse: Warehouse, label: str = ""
) -> LoadResult:
    """Upsert the withdrawal exports into the withdrawal table."""
    table = warehouse.table(schemas.WITHDRAWS)
    return process_uploads(
        files,
        layouts.WITHDRAWALS,
        lambda df: withdrawals.check_withdrawals(df, table.spec.key),
        lambda df: table.upsert(warehouse.stamp(df), label=label),
        warehouse,
    )


def load_rewards(raw: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Upsert only the ledger's rewards, using the earnings table's configured key."""
    table = warehouse.table(schemas.EARNINGS)
    with intermediates(warehouse.spark):
        valid, invalid = parse_and_write_ledger(raw)
        result, _ = run_in_parallel(
            warehouse.spark,
            lambda: table.upsert(
                warehouse.stamp(events.keyed_earnings(valid, table.spec.key))
            ),
            lambda: _quarantine_entries(invalid, warehouse),
        )
    return result


def load_ledger(
    raw: DataFrame,
    files: DataFrame,
    reviewed_keys: DataFrame,
    warehouse: Warehouse,
    label: str = "",
    keys: Mapping[TableSpec, Sequence[str]] | None = None,
) -> list[LoadResult]:
    """Upsert swaps, earnings, deposits and withdrawals, and export the review queue.

    No table is written unless every event is routed to a bucket. Each table is upserted atomically
    by key, so a run that fails between tables is safe to retry. With a `label`, the retry skips
    tables that the failed run already committed.

    Tables are keyed by event unless they were created with other `keys`.
    """
    warehouse.choose_keys(keys or {})

    def make_upsert(
        spec: TableSpec, by_event: DataFrame, build_by_key: Callable
    ) -> Callable[[], LoadResult]:
        table = warehouse.table(spec)
        df = by_event if table.spec.key == EVENT_KEY else build_by_key(table.spec.key)
        stamped = warehouse.stamp(df.withColumn("origin", lit(LEDGER_ORIGIN)))
        return lambda: table.upsert(stamped, supplied=spec.columns, label=label)

    with intermediates(warehouse.spark):
        valid, invalid = parse_and_write_ledger(raw)
        summaries, _ = run_in_parallel(
            warehouse.spark,
            lambda: saved(events.summarize_events(valid)),
            lambda: _quarantine_entries(invalid, warehouse),
        )
        review_cases = saved(routing.review_cases(valid, summaries))
        routing.verify_review_coverage(summaries, review_cases)

        keyed_swaps = partial(events.keyed_swaps, valid, summaries)
        keyed_earnings = partial(events.keyed_earnings, valid)
        keyed_deposits = partial(events.keyed_deposits, valid)
        *results, _, _ = run_in_parallel(
            warehouse.spark,
            make_upsert(schemas.SWAPS, events.unified_swaps(summaries), keyed_swaps),
            make_upsert(
                schemas.EARNINGS, events.extract_earnings(summaries), keyed_earnings
            ),
            make_upsert(
                schemas.BRL_DEPOSITS,
                events.extract_fiat_deposits(summaries),
                keyed_deposits,
            ),
            lambda: load_withdrawals(files, warehouse, label),
            lambda: quarantine_incomplete_swaps(summaries, warehouse),
            lambda: export_review_queue(review_cases, reviewed_keys, warehouse),
        )
    return results


def _quarantine_entries(invalid: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.quarantine("invalid_entries").replace(invalid)

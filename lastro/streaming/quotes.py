"""A stream that updates the price table as provider payloads arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lastro import schemas
from lastro.jobs.quotes import upsert_prices
from lastro.operators.quotes import loading
from lastro.schemas import QUOTE_KEY
from lastro.session import run_in_parallel, saved
from lastro.sources.payloads import check_payloads
from lastro.sources.tables import Table
from lastro.sources.warehouse import Warehouse
from lastro.streaming.runtime import MicroBatch, start_stream


def start_quotes(
    payloads: DataFrame,
    series: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Upsert quotes for registered series up to `as_of`, which defaults to the batch's load date.

    Each price is stored with its source payload ID, so a late-arriving payload cannot overwrite
    a price from a newer one.
    """

    def write_batch(batch: MicroBatch) -> None:
        prices_table = batch.warehouse.table(schemas.PRICES)
        windows = loading.build_full_history_windows(
            series, as_of or batch.warehouse.load_time.date()
        )
        valid_df, rejected_df = check_payloads(batch.rows)
        updates_df = drop_superseded_quotes(
            saved(loading.select_quotes_in_windows(valid_df, windows)), prices_table
        )
        quarantine = batch.warehouse.quarantine("streamed_payloads")
        run_in_parallel(
            batch.warehouse.spark,
            lambda: upsert_prices(
                batch.warehouse.stamp(updates_df), batch.warehouse, label=batch.label
            ),
            lambda: quarantine.append(rejected_df, batch.label),
        )

    return [start_stream(payloads, "quotes", warehouse, write_batch, every)]


def drop_superseded_quotes(quotes: DataFrame, prices_table: Table) -> DataFrame:
    """Drop quotes whose key already has a price from a newer payload. Evaluates `quotes` repeatedly.

    Only stored prices with matching keys and a payload ID above the batch minimum are relevant.
    Both predicates are pushed down to the Parquet scan. The ID filter skips nearly the whole table
    for in-order payloads, and the key filter stops a late one from scanning everything loaded since.
    """
    (min_payload_id,), existing_df = run_in_parallel(
        prices_table.spark,
        quotes.agg(F.min("payload_id")).first,
        lambda: prices_table.read_matching(quotes.select(*QUOTE_KEY)),
    )
    newer_df = existing_df.filter(col("payload_id") > lit(min_payload_id))
    newer_df = newer_df.select(*QUOTE_KEY, col("payload_id").alias("rival_id"))
    is_latest = col("rival_id").isNull() | (col("rival_id") <= col("payload_id"))
    return (
        quotes.join(newer_df, list(QUOTE_KEY), "left")
        .filter(is_latest)
        .drop("rival_id")
    )

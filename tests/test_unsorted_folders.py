"""Valid and invalid entries are written to their partitions without a per-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from lastro.jobs.ledger import parse_and_write_ledger
from lastro.session import unsorted_folders

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_write_uses_concurrent_writers(spark, odd, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy_parquet(writer, *args, **kwargs):
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_KEY)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    valid_df, invalid_df = parse_and_write_ledger(odd.ledger_entries)
    # Spark falls back to sorting as soon as the writer limit is reached.
    assert len(writer_limits) == 1 and writer_limits[0] > 2
    assert valid_df.count() + invalid_df.count() == odd.ledger_entries.count()


def test_config_is_restored_after_last_overlapping_context_exits(spark):
    first_context = unsorted_folders(spark)
    first_context.__enter__()
    with unsorted_folders(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_WRITERS_KEY) != "0"
    assert spark.conf.get(MAX_WRITERS_KEY) == "0"

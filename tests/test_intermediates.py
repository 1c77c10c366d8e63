"""Test that a job cleans up its own intermediate tables on exit and leaves other tables intact."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name, raise_error

from lastro.jobs import ledger
from lastro.plans import quotes, trades
from lastro.session import checkpointed, run_in_parallel, intermediates, saved


def count_tables(directory: Path) -> int:
    return len(list(directory.rglob("_SUCCESS")))


def test_scope_cleans_up_only_its_own_tables(spark, shared):
    existing_df = saved(spark.range(1))
    with intermediates(spark) as retain:
        with intermediates(spark) as retain_for_outer:
            steps = (
                lambda: saved(spark.range(2)),
                lambda: checkpointed(spark.range(3)),
            )
            saved_df, checkpointed_df = run_in_parallel(spark, *steps)
            union_df = retain_for_outer(saved_df.union(checkpointed_df))
            assert count_tables(shared) == 4
        assert count_tables(shared) == 2
        result_df = retain(union_df.union(existing_df))
    assert len(list(shared.iterdir())) == 2
    assert (existing_df.count(), result_df.count()) == (1, 6)


def test_concurrent_scopes_are_isolated(spark, shared):
    def run_job(num_rows: int):
        with intermediates(spark) as retain:
            return retain(saved(saved(spark.range(num_rows))))

    results = run_in_parallel(spark, lambda: run_job(1), lambda: run_job(2))
    assert [df.count() for df in results] == [1, 2] and count_tables(shared) == 2


def test_scope_cleans_up_on_failure(spark, shared):
    with pytest.raises(Exception, match="stopped"), intermediates(spark):
        saved(
            saved(spark.range(2)).select(raise_error("stopped").cast("int").alias("n"))
        )
    assert not any(shared.iterdir())
    assert saved(spark.range(2)).count() == 2


@pytest.mark.parametrize("plan", [trades.rebuild_cost_basis, trades.trades_in_period])
def test_range_partition_sampling_does_not_recompute_cost_basis(
    spark, odd_dir, plans_run, plan
):
    plan(spark, odd_dir)
    (cost_basis_plan,) = (
        executed_plan for executed_plan in plans_run if "_steps" in executed_plan
    )
    assert "rangepartitioning" not in cost_basis_plan


def test_validate_ledger_writes_valid_entries_once(odd, warehouse, shared):
    valid_df, _ = ledger.validate_ledger(odd.ledger_entries, warehouse)
    assert not any(shared.iterdir()) and count_tables(Path(warehouse.root)) == 2
    assert all(
        "is_valid=true" in path
        for path, in valid_df.select(input_file_name()).collect()
    )

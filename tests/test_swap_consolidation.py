"""Swap consolidation rewrites the swap table without recomputing its sources."""

from __future__ import annotations

from lastro.jobs.swaps import consolidate_swaps


def test_range_partition_sampling_does_not_recompute_sources(
    odd, warehouse, shared, plans_run
):
    sources = (odd.crypto_swaps, odd.ledger_entries, odd.fill_reports, odd.export_files)
    swaps_df = consolidate_swaps(*sources, warehouse)
    (write_plan,) = (plan for plan in plans_run if "rangepartitioning" in plan)
    assert "ledger_entries.parquet" not in write_plan
    assert write_plan.index("partial_min_by") < write_plan.index("Exchange")
    assert "".join(plans_run).count("fill_reports.parquet") == 1
    assert not any(shared.iterdir()) and swaps_df.count()

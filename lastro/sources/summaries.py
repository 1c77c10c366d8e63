"""Incrementally maintained summary tables that let loads avoid scanning a large source table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lastro.operators.keyed import lookup
from lastro.sources.tables import LoadResult, Table
from lastro.sources.versions import Version


@dataclass(frozen=True)
class SummaryTable:
    """An aggregate `table` with one row per `source` group, keyed by a subset of the source key.

    `describe` maps each source row to a partial aggregate, and `combine` reduces those to one per
    group. Every write is labelled with the source version it reflects, so staleness is always
    detected, regardless of which job writes the source or where a job fails.
    """

    source: Table
    table: Table
    describe: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current summary without writing, recomputing it if the table is stale."""
        return self.table.read() if self._changes() == [] else self.recomputed()

    def recomputed(self) -> DataFrame:
        """Compute the summary from a full scan of the source."""
        return self.combine(self.describe(self.source.read()))

    def refresh(self, added: LoadResult | None = None) -> Table:
        """Refresh the table using the cheapest safe strategy, and return it.

        Pass a load as `added` only if it overwrote nothing that contributes to the summary. Its
        rows are then merged into the stored aggregates without scanning the source. Other upserts
        recompute the affected groups, and a full overwrite recomputes all groups.
        """
        if (changes := self._changes()) == []:
            return self.table
        label = "".join(
            map(_format_version_label, self.source.versions.published()[-1:])
        )
        if changes is None:
            self.table.replace(self.recomputed(), label)
        elif added and changes == list(added.written):
            self._absorb(added.loaded(), label)
        else:
            self._recompute_touched(changes, label)
        return self.table

    def _changes(self) -> list[Version] | None:
        """Return the unprocessed source versions, or None if a full recompute is required."""
        labels = {version.label for version in self.table.versions.published()}
        processed = [
            v
            for v in self.source.versions.published()
            if _format_version_label(v) in labels
        ]
        if labels and not processed:
            return None
        changes = self.source.changes_since(processed[-1].number if processed else 0)
        has_stable_groups = set(self.table.spec.key) <= set(self.source.spec.key)
        return changes if has_stable_groups or changes == [] else None

    def _absorb(self, new_df: DataFrame, label: str) -> None:
        existing_df = self.table.read_matching(new_df.select(*self.table.spec.key))
        self.table.upsert(
            self.combine(existing_df.unionByName(self.describe(new_df))), label=label
        )

    def _recompute_touched(self, changes: Sequence[Version], label: str) -> None:
        group_cols = self.table.spec.key
        affected_keys = self.source.keys_written(changes).select(*group_cols).distinct()
        recomputed_df = self.combine(
            self.describe(self.source.read_matching(affected_keys))
        )
        updates_df = lookup(
            affected_keys, recomputed_df.withColumn("_remains", lit(True)), group_cols
        )
        self.table.upsert(
            updates_df, delete_where=col("_remains").isNull(), label=label
        )


def _format_version_label(source_version: Version) -> str:
    return f"through_{source_version.number}_{source_version.attempt}"

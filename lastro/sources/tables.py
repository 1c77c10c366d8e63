"""Parquet tables with atomic replace, append and upsert.

Parquet has no MERGE, and rewriting a large table for every small batch is too slow. Tables are
therefore merge-on-read: an upsert writes only its own rows as a new layer, and reads merge the
layers. As layers accumulate the small ones are compacted, so large ones are rarely rewritten.
`constraints` validates every write, and `skipping` prunes most files from a read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from lastro.functions.periods import Period
from lastro.operators.keyed import keep_last_per_key, lookup, union_all
from lastro.schemas import TableSpec
from lastro.sources import constraints
from lastro.sources.constraints import DELETED_COLUMN, ConstraintViolation
from lastro.sources.filesystem import Folder
from lastro.sources.skipping import YEAR_COLUMN, ReadFilter, build_partitioned_writer
from lastro.sources.versions import VersionHistory, Version, VersionedFolder

MAX_LAYERS = 12

# A layer is compacted unless it is this many times larger than all newer layers combined.
MERGE_RATIO = 10

_KEY_MARKER = "key."
_MERGE_LABEL = "_merged"


class Table:
    """A versioned table defined by a `TableSpec` and a storage location.

    A write with a duplicate key or a null in a required column raises `ConstraintViolation` and
    leaves the table unchanged. A write with a `label` is idempotent, so retrying a batch or stage
    has no effect.

    Callers can pass `dealt=True` if the rows are already range-partitioned by key, to avoid
    sampling and shuffling them again. Constraints are enforced either way.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, location)
        self._folder = Folder(spark, location)
        key_markers = self._folder.names(f"{_KEY_MARKER}*") if spec.key else []
        self.spec = (
            replace(spec, key=tuple(key_markers[0].split(".")[1:]))
            if key_markers
            else spec
        )

    def choose_key(self, key: Sequence[str]) -> None:
        """Override the key before the table's first write, and persist it for later jobs."""
        self.spec.check_key(key)
        if set(key) != set(self.spec.key):
            if self.version or self._folder.names(f"{_KEY_MARKER}*"):
                raise ValueError(
                    f"{self.spec.name} is already keyed by {', '.join(self.spec.key)}"
                )
            self._folder.create_marker(_KEY_MARKER + ".".join(key))
            self.spec = replace(self.spec, key=tuple(key))

    @property
    def version(self) -> int:
        """The current version number, or 0 if the table has never been written."""
        return max((version.number for version in self.versions.published()), default=0)

    def read(
        self, version: int | None = None, period: Period | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one at `version`. Later writes don't affect it.

        With a `period`, only the matching year partitions are scanned for rows.
        """
        read_filter = ReadFilter.during(period, self.spec)
        return self.read_layers(self.versions.in_force(version), read_filter)

    def read_or(self, default: DataFrame) -> DataFrame:
        """Read the table, or return `default` if it has never been written."""
        return self.read() if self.version else default

    def read_matching(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Read the rows that match `keys`, which has some or all of the key columns.

        If it includes the leading key column, only the file ranges around those keys are read. A
        small key set never shuffles the table. `keys` is evaluated twice; materialize it if costly.
        """
        layers = self.versions.in_force(version)
        return self.read_layers(
            layers, ReadFilter.matching(keys, self.spec) if layers else None
        )

    def read_layers(
        self, layers: Sequence[Version], read_filter: ReadFilter | None = None
    ) -> DataFrame:
        """Merge consecutive layers and drop the deleted rows."""
        merged_df = self._merged(layers, read_filter or ReadFilter())
        return merged_df.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)

    def highest(self, column: str) -> int | None:
        """Return the maximum of a column, such as a load sequence number, across all layers.

        The large base layer is filtered to values above the other layers' maximum, so Parquet
        statistics can skip most of it.
        """
        scans = [self._scan(layer) for layer in self.versions.in_force()]
        max_value = None
        for scan_group in filter(None, (scans[1:], scans[:1])):
            df = union_all(scan_group).filter(
                "true" if max_value is None else f"{column} > {max_value}"
            )
            (max_value,) = df.agg(coalesce(F.max(column), lit(max_value))).first()
        return max_value

    def changes_since(self, version: int) -> list[Version] | None:
        """Return the upserts and appends after `version`, or None after expiry or a full overwrite."""
        newer_versions = [
            write for write in self.versions.published() if write.number > version
        ]
        changes = [write for write in newer_versions if write.label != _MERGE_LABEL]
        is_contiguous = not newer_versions or newer_versions[
            -1
        ].number - version == len(newer_versions)
        return (
            changes
            if is_contiguous and all(write.since > 1 for write in changes)
            else None
        )

    def keys_written(self, layers: Sequence[Version]) -> DataFrame:
        """Return the keys inserted, updated or deleted in the given layers."""
        return union_all(self._scan(layer).select(*self.spec.key) for layer in layers)

    def start_from(self, rows: Callable[[], DataFrame]) -> None:
        """Write the table's first version from `rows()`, unless it already has one."""
        if not self.version:
            self.replace(rows())

    def replace(self, rows: DataFrame, label: str = "", dealt: bool = False) -> None:
        """Overwrite the table with `rows`. Missing columns are set to null."""
        history = self.versions.published()
        if not history.labelled(label):
            draft = history.draft(since=1, label=label)
            self._write(self._checked(rows, draft, dealt), draft)

    def append(self, rows: DataFrame, label: str = "") -> LoadResult:
        """Append rows without modifying existing ones. In a keyed table their keys must be new."""
        history = self.versions.published()
        if completed_load := self._finished(history, label):
            return completed_load
        if key := self.spec.key:
            if conflict := self.read_matching(rows.select(*key)).select(*key).first():
                raise ConstraintViolation(
                    f"{self.spec.name} already has the key {conflict.asDict()}"
                )
        return self._add_layer(rows, history, label)

    def upsert(
        self,
        batch_df: DataFrame,
        supplied: Sequence[str] | None = None,
        order: Sequence[str] = (),
        delete_where: Column | None = None,
        label: str = "",
        dealt: bool = False,
    ) -> LoadResult:
        """Insert or update by key. Duplicate keys require an `order`; the last row is kept.

        The `supplied` columns, by default all batch columns, overwrite existing values even with
        null. Other columns keep their existing values and are null in new rows. Batch rows that
        match `delete_where` delete their key instead.
        """
        key = list(self.spec.key)
        if not key:
            raise ValueError(f"{self.spec.name} has no key; append to it")
        history = self.versions.published()
        if completed_load := self._finished(history, label):
            return completed_load
        supplied_cols = {*key, *(batch_df.columns if supplied is None else supplied)}
        rows = keep_last_per_key(batch_df, key, order) if order else batch_df
        if delete_where is not None:
            rows = rows.withColumn(DELETED_COLUMN, delete_where)
        if omitted_cols := [
            name for name in self.spec.columns if name not in supplied_cols
        ]:
            existing_df = self.read_matching(batch_df.select(*key)).select(
                *key, *omitted_cols
            )
            rows = lookup(rows.drop(*omitted_cols), existing_df, key)
        return self._add_layer(rows, history, label, dealt)

    def compact(self) -> None:
        """Compact small layers once `MAX_LAYERS` is exceeded. Upserts and appends trigger this."""
        layers = self.versions.in_force()
        if len(layers) <= MAX_LAYERS:
            return
        sizes = [self.versions.size(layer) for layer in layers]
        small_indexes = (
            i
            for i, size in enumerate(sizes)
            if size <= MERGE_RATIO * sum(sizes[i + 1 :])
        )
        to_compact = layers[next(small_indexes, len(layers) - 2) :]
        rows = (
            self.read_layers(layers)
            if to_compact == layers
            else self._merged(to_compact, ReadFilter())
        )
        draft = self.versions.published().draft(to_compact[0].since, _MERGE_LABEL)
        self._write(
            self._checked(rows if self.spec.key else rows.hint("rebalance"), draft),
            draft,
        )

    def finished_load(self, label: str) -> LoadResult | None:
        """Return the result of the write with this label, if it has been published."""
        return self._finished(self.versions.published(), label) if label else None

    def skipped_load(self) -> LoadResult:
        """Return the result of a no-op load."""
        return LoadResult(self, self.version, ())

    def _finished(self, history: VersionHistory, label: str) -> LoadResult | None:
        version = history.labelled(label)
        return LoadResult(self, version.number - 1, (version,)) if version else None

    def _add_layer(
        self, rows: DataFrame, history: VersionHistory, label: str, dealt: bool = False
    ) -> LoadResult:
        draft = history.draft(label=label)
        result = self._write(self._checked(rows, draft, dealt), draft)
        if len(history.in_force()) >= MAX_LAYERS:
            self.compact()
        return result

    def _checked(
        self, rows: DataFrame, draft: Version, dealt: bool = False
    ) -> DataFrame:
        df = constraints.cast_to_schema(rows, self.spec)
        if self.spec.key:
            # Long-lived layers get files with disjoint key ranges, at the cost of a sampling pass.
            is_long_lived = draft.since == 1 or draft.label == _MERGE_LABEL
            df = constraints.repartition_by_unique_key(
                df, self.spec, is_long_lived and not dealt
            )
        return constraints.enforce_not_null(df, self.spec)

    def _write(self, checked_df: DataFrame, draft: Version) -> LoadResult:
        with constraints.reporting_violations():
            build_partitioned_writer(checked_df, self.spec).parquet(
                self.versions.path(draft)
            )
        self.versions.publish(draft)
        return LoadResult(self, draft.number - 1, (draft,))

    def _scan(self, layer: Version) -> DataFrame:
        """Read one layer. Spark's partition discovery only works under a single root path."""
        partition_ddl = f", {YEAR_COLUMN} INT" if self.spec.dated_by else ""
        reader = self.spark.read.schema(
            f"{self.spec.ddl}, {DELETED_COLUMN} BOOLEAN{partition_ddl}"
        )
        return reader.parquet(self.versions.pattern(layer))

    def _merged(self, layers: Sequence[Version], read_filter: ReadFilter) -> DataFrame:
        """Return the latest row for each key across the layers, including tombstones."""
        if not layers:
            return self.spec.empty(self.spark).withColumn(DELETED_COLUMN, lit(False))
        scans = [
            read_filter.of_layer(self._scan(layer)).withColumn(
                "_layer", lit(layer.number)
            )
            for layer in layers
        ]
        if self.spec.key and len(scans) > 1:
            join_cols = [*self.spec.key, "_layer"]
            later_df = union_all(scans[1:]).selectExpr(
                *(f"{name} AS _later{name}" for name in join_cols)
            )
            same_key = " AND ".join(
                f"{name} <=> _later{name}" for name in self.spec.key
            )
            is_superseded = expr(f"{same_key} AND _later_layer > _layer")
            scans = [
                union_all(scans[:-1]).join(later_df, is_superseded, "left_anti"),
                scans[-1],
            ]
        return (
            union_all(scans)
            .filter(read_filter.on_row)
            .select(*self.spec.columns, DELETED_COLUMN)
        )


@dataclass(frozen=True)
class LoadResult:
    """The result of an append or upsert. `written` holds its layer, or is empty if skipped."""

    table: Table
    version_before: int
    written: tuple[Version, ...]

    def replaced(self) -> DataFrame:
        """Return the previous values of the rows that an upsert updated."""
        keys = self.loaded().select(*self.table.spec.key)
        return self.table.read_matching(keys, self.version_before)

    def before(self) -> DataFrame:
        """Return the table snapshot from before the load."""
        return self.table.read(self.version_before)

    def after(self) -> DataFrame:
        """Return the table snapshot from immediately after the load."""
        return self.table.read(self.version_before + len(self.written))

    def loaded(self) -> DataFrame:
        """Return the rows that the load inserted or updated."""
        return self.table.read_layers(self.written)

    def with_actions(self) -> DataFrame:
        """Return the table after an upsert, with each row's `action`. Assumes no deletes.

        The action is 'inserted' for a new key, 'updated' for a reloaded key, and otherwise 'kept'.
        """
        before_df = self.before()
        loaded_df = self.loaded()
        key = self.table.spec.key
        # This is a full scan anyway, so a job to compute the loaded key bounds would gain nothing.
        unchanged_df, replaced_df = (
            lookup(before_df, loaded_df, key, how) for how in ("left_anti", "left_semi")
        )
        changed_df = self._loaded_with_actions(replaced_df)
        result_df = changed_df.unionByName(
            unchanged_df.withColumn("action", lit("kept"))
        )
        return result_df.select(*before_df.columns, "action")

    def counts(self) -> DataFrame:
        """Return one row of before, inserted, updated and after counts. Assumes no deletes."""
        actions_df = self._loaded_with_actions(self.replaced()).select("action")
        before_count, inserted_count, updated_count = (
            count_if(col("action") == action)
            for action in ("stored", "inserted", "updated")
        )
        return actions_df.union(self.before().select(lit("stored"))).agg(
            lit(self.table.spec.name).alias("table_name"),
            before_count.alias("rows_before"),
            inserted_count.alias("rows_inserted"),
            updated_count.alias("rows_updated"),
            (before_count + inserted_count).alias("rows_after"),
        )

    def _loaded_with_actions(self, replaced_df: DataFrame) -> DataFrame:
        key = list(self.table.spec.key)
        updated_keys = replaced_df.select(*key, lit("updated").alias("action"))
        return lookup(self.loaded(), updated_keys, key).fillna("inserted", ["action"])

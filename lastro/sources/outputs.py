"""Outputs without a declared schema: quarantined rows, report bundles and CSV exports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from lastro.session import run_in_parallel
from lastro.sources.filesystem import Folder
from lastro.sources.versions import VersionedFolder

# Use standard CSV quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ParquetOutput:
    """A versioned Parquet output of any schema, such as a quarantine. Old versions are retained.

    Set `sparse` when the output is a small subset of a large scan. The rows are then rebalanced
    before writing, to avoid creating one small file per input partition.
    """

    def __init__(
        self, spark: SparkSession, location: str, sparse: bool = False
    ) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, location)
        self._sparse = sparse

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the current data with `rows` and return a DataFrame over the written files.

        `verify` is called on the written data first and can raise to prevent publishing.
        """
        draft = self.versions.draft(since=1)
        self._writer(rows).partitionBy(*partition_by).parquet(self.versions.path(draft))
        written_df = self.spark.read.schema(rows.schema).parquet(
            self.versions.pattern(draft)
        )
        if verify:
            verify(written_df)
        self.versions.publish(draft)
        return written_df

    def append(self, rows: DataFrame, label: str) -> None:
        """Append `rows` idempotently, skipping the write if `label` is already published."""
        history = self.versions.published()
        if not history.labelled(label):
            draft = history.draft(label=label)
            self._writer(rows).parquet(self.versions.path(draft))
            self.versions.publish(draft)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(
            *map(self.versions.pattern, self.versions.in_force())
        )

    def read_or(self, default: DataFrame) -> DataFrame:
        """Read the current data, or return `default` if nothing has been published."""
        return self.read() if self.versions.published() else default

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (rows.hint("rebalance") if self._sparse else rows).write


class TableBundle:
    """Related tables published atomically by one commit marker, so readers never mix two runs."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, location)

    def replace(self, tables: Mapping[str, DataFrame], label: str = "") -> None:
        """Replace the current bundle with `tables`, unless `label` is already published."""
        history = self.versions.published()
        if not history.labelled(label):
            draft = history.draft(since=1, label=label)
            path = self.versions.path(draft)
            writes = (
                partial(tables[name].write.parquet, f"{path}/{name}") for name in tables
            )
            run_in_parallel(self.spark, *writes)
            self.versions.publish(draft)

    def read(self, label: str = "") -> dict[str, DataFrame]:
        """Return the tables of the latest or labelled version by name; empty if there is none."""
        history = self.versions.published()
        if not (
            version := (
                history.labelled(label) if label else next(reversed(history), None)
            )
        ):
            return {}
        names = Folder(self.spark, self.versions.path(version)).names("*")
        pattern = self.versions.pattern(version)
        return {name: self.spark.read.parquet(f"{pattern}/{name}") for name in names}


class CsvExport:
    """CSV files with a header. Each export replaces the previous one once it is complete."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, location)

    @property
    def path(self) -> str:
        """The directory of the current export."""
        return self.versions.path(self.versions.published()[-1])

    def replace(self, rows: DataFrame) -> int:
        """Publish `rows` as the current export and return the row count."""
        draft = self.versions.draft(since=1)
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write
        writer.options(**_CSV_OPTIONS).csv(self.versions.path(draft))
        self.versions.publish(draft)
        return observation.get["rows"]

    def read(self) -> DataFrame:
        """Read the current export with all columns as strings."""
        reader = self.spark.read.options(**_CSV_OPTIONS, multiLine="true")
        return reader.csv(self.versions.pattern(self.versions.published()[-1]))

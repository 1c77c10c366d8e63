"""The storage root for the jobs' tables, quarantined data, exports and checkpoints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from lastro.schemas import WAREHOUSE_TABLES, TableSpec
from lastro.session import new_work_path
from lastro.sources.filesystem import Folder
from lastro.sources.outputs import TableBundle, CsvExport, ParquetOutput
from lastro.sources.tables import Table


class Warehouse:
    """Provides access to an output location, with a single load timestamp for the whole run.

    Without a `root`, a new folder under `spark.checkpoint.dir` is used, which suits trial runs.
    The load time defaults to now; a naive datetime is treated as UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        load_time: datetime | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root or new_work_path(spark, "warehouse")).rstrip("/")
        timestamp = load_time or datetime.now(UTC)
        self.load_time = (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/tables/{spec.name}", spec)

    def choose_keys(self, keys: Mapping[TableSpec, Sequence[str]]) -> None:
        """Set the keys of unwritten tables. Nothing changes if any key has an unknown column."""
        for spec, key in keys.items():
            spec.check_key(key)
        for spec, key in keys.items():
            self.table(spec).choose_key(key)

    def written_tables(self) -> list[Table]:
        names = Folder(self.spark, f"{self.root}/tables").names("*")
        return [self.table(spec) for spec in WAREHOUSE_TABLES if spec.name in names]

    def quarantine(self, name: str) -> ParquetOutput:
        """Return the output for a job's rejected rows or files."""
        return ParquetOutput(self.spark, f"{self.root}/quarantine/{name}", sparse=True)

    def dataset(self, name: str) -> ParquetOutput:
        """Return the output for an intermediate dataset used by downstream jobs."""
        return ParquetOutput(self.spark, f"{self.root}/datasets/{name}")

    def bundle(self, name: str) -> TableBundle:
        """Return the output for a set of reports that are read together."""
        return TableBundle(self.spark, f"{self.root}/bundles/{name}")

    def export(self, name: str) -> CsvExport:
        return CsvExport(self.spark, f"{self.root}/exports/{name}")

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{name}"

    @property
    def processed_at(self) -> Column:
        return lit(self.load_time.isoformat(sep=" ")).cast("timestamp_ntz")

    def stamp(self, df: DataFrame) -> DataFrame:
        """Set `processed_at` to the run's load time."""
        return df.withColumn("processed_at", self.processed_at)

"""Ad hoc SQL over the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lastro import schemas
from lastro.functions.periods import Period
from lastro.sources.inputs import Inputs
from lastro.sources.warehouse import Warehouse


def load_stored_tables(
    inputs: Inputs, period: Period | None = None
) -> dict[str, DataFrame]:
    """Return the typed inputs and the warehouse tables in the input folder, keyed by name.

    A `period` filters the year-partitioned tables, so queries scan only the matching partitions.
    """
    input_specs = [spec for spec in schemas.TYPED_INPUTS if inputs.has(spec)]
    warehouse_tables = Warehouse(inputs.spark, inputs.folder).written_tables()
    return {
        **{spec.name: inputs.latest(spec, period) for spec in input_specs},
        **{
            t.spec.name: t.read(period=period if t.spec.dated_by else None)
            for t in warehouse_tables
        },
    }


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register `tables` as temp views and run `query`, binding its `:name` parameters as values."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))

"""Import a directory tree of exported files into the input tables used by the other jobs.

Each table is read from an optional subdirectory of the same name:

    ledger_entries/user_id=7/2024.csv        also fill_reports and the manually maintained sheets
    export_files/kind=withdrawals/user_id=7/2024.csv
    quote_payloads/provider=binance/symbol=BTCUSDT/2025-07-31.json
    quote_series/series.csv                  also the other typed tables, with column name headers
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from lastro import schemas
from lastro.operators.ordered import with_global_row_number
from lastro.schemas import TableSpec
from lastro.session import run_in_parallel
from lastro.sources import layouts
from lastro.sources.files import scan_csv, scan_whole_files
from lastro.sources.filesystem import Folder
from lastro.sources.inputs import Inputs, conform_to_schema
from lastro.sources.warehouse import Warehouse

_CSV_LAYOUTS = {
    schemas.LEDGER_ENTRIES: layouts.LEDGER,
    schemas.FILL_REPORTS: layouts.FILL_REPORT,
    schemas.TRADE_SHEET: layouts.TRADE_SHEET,
    schemas.INCOME_SHEET: layouts.INCOME_SHEET,
    schemas.ALLOCATION_SHEET: layouts.ALLOCATION_SHEET,
}
_WHOLE_FILE_FOLDERS = {
    schemas.EXPORT_FILES: "kind STRING, user_id BIGINT",
    schemas.QUOTE_PAYLOADS: "provider STRING, symbol STRING",
}


def import_files(source_dir: str, inputs: Inputs) -> None:
    """Overwrite each input table with the contents of its source files, in path order.

    A table with no source files is left unchanged, or created empty if missing. Files rejected for
    invalid headers are recorded in the data directory's `<table>_files` quarantine.
    """
    spark = inputs.spark
    source = Folder(spark, source_dir)
    warehouse = Warehouse(spark, inputs.folder)
    source_names = source.names("*")
    if not source_names:
        raise FileNotFoundError(f"There is nothing to import in {source_dir}")

    def import_table(spec: TableSpec) -> None:
        if spec.name in source_names and source.size(spec.name):
            inputs.imports(spec).replace(
                conform_to_schema(_read(spec, source / spec.name, warehouse), spec)
            )
        elif not inputs.has(spec):
            inputs.imports(spec).replace(spec.empty(spark))

    specs = (*_CSV_LAYOUTS, *_WHOLE_FILE_FOLDERS, *schemas.TYPED_INPUTS)
    run_in_parallel(spark, *(partial(import_table, spec) for spec in specs))


def _read(spec: TableSpec, path: str, warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    if spec in _CSV_LAYOUTS:
        df, rejected_files = scan_csv(spark, path, _CSV_LAYOUTS[spec])
        warehouse.quarantine(f"{spec.name}_files").replace(rejected_files)
        df = df.withColumnRenamed("file_name", "export_file")
    elif spec in _WHOLE_FILE_FOLDERS:
        df = scan_whole_files(spark, path, _WHOLE_FILE_FOLDERS[spec])
    else:
        options = {
            "header": True,
            "enforceSchema": False,
            "escape": '"',
            "mode": "FAILFAST",
        }
        return spark.read.csv(path, spec.ddl, **options)
    return with_global_row_number(df, "place", spec.columns[0])

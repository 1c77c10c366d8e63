"""Command-line interface. See `python -m lastro --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lastro.functions.periods import Period
from lastro.jobs.imports import import_files
from lastro.plans.catalog import PLANS
from lastro.session import build_session
from lastro.sources.inputs import Inputs
from lastro.sources.sql import run_sql, load_stored_tables
from lastro.sources.warehouse import Warehouse
from lastro.streaming.catalog import STREAMS, run_stream

_OPTION_TYPES = {
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "date | None": {"type": lambda text: date.fromisoformat(text) if text else None},
    "datetime": {"type": datetime.fromisoformat},
    "int": {"type": int},
    "str": {"type": str},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lastro").setLevel(logging.INFO)

    command = options.pop("command")
    save_to = options.pop("save_to", None)
    result = command(build_session(), **options)
    if save_to:
        result.write.parquet(save_to)
    elif result is not None:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lastro", description="Investment bookkeeping on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, has_result: bool = True
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(command).replace("%", " percent")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("data_dir", help="the folder of input tables")
        if has_result:
            subparser.add_argument(
                "--save-to", help="a new folder for the result, as Parquet"
            )
        return subparser

    add_command("import", _run_import, has_result=False).add_argument(
        "--source-dir", required=True
    )

    sql = add_command("sql", _run_sql)
    sql.add_argument("text", help="the statement, with :name for parameters")
    split_key_value = partial(str.split, sep="=", maxsplit=1)
    sql.add_argument(
        "parameters", nargs="*", type=split_key_value, metavar="name=value"
    )
    sql.add_argument(
        "--year", type=int, help="read only this year of the tables stored by year"
    )

    stream = add_command("stream", _run_stream, has_result=False)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing-dir", required=True, help="has a subfolder per input table"
    )
    stream.add_argument("--output-dir", required=True)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    for name, plan in PLANS.items():
        _add_keyword_options(add_command(name, plan), plan)
    return parser


def _add_keyword_options(parser: argparse.ArgumentParser, plan: Callable) -> None:
    for param in inspect.signature(plan).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            annotation = param.annotation
            kwargs = (
                _OPTION_TYPES.get(annotation)
                or _OPTION_TYPES[annotation.removesuffix(" | None")]
            )
            flag = "--" + param.name.replace("_", "-")
            parser.add_argument(
                flag, default=param.default, help="default: %(default)s", **kwargs
            )


def _run_import(spark: SparkSession, data_dir: str, source_dir: str) -> None:
    """Import a directory tree of exported files into the input tables."""
    import_files(source_dir, Inputs(spark, data_dir))


def _run_sql(
    spark: SparkSession,
    data_dir: str,
    text: str,
    parameters: list[list[str]],
    year: int | None,
) -> DataFrame:
    """Run SQL over the stored tables."""
    tables = load_stored_tables(
        Inputs(spark, data_dir), Period.year(year) if year else None
    )
    return run_sql(spark, tables, text, dict(parameters))


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    landing_dir: str,
    output_dir: str,
    every: str | None,
) -> None:
    """Incrementally update tables from landing files, resuming from the last checkpoint."""
    run_stream(
        name, landing_dir, Inputs(spark, data_dir), Warehouse(spark, output_dir), every
    )

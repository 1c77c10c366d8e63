"""Spark session setup, intermediate table lifecycle and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lastro.sources.filesystem import Folder, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each expression's Python call site more than doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let micro-batches and repeated loads reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Temporary directory of the innermost active `intermediates` block.
_scope: ContextVar[str | None] = ContextVar("intermediates", default=None)

_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Per session: the count of active `unsorted_folders` blocks and the stack that restores its config.
_unsorted_blocks: dict[SparkSession, tuple[int, ExitStack]] = {}
_unsorted_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession configured for these jobs. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("lastro").config(
        map={**_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config for the duration of a `with` block."""
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unsorted_folders(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers for partitioned writes in a `with` block.

    Otherwise each task first sorts all its rows by the partition columns. The setting is
    reference-counted across threads, because a write planned with it cannot run without it.
    For the same reason, no other thread should start an unsorted partitioned write outside a block.
    """
    with _unsorted_lock:
        ref_count, exit_stack = _unsorted_blocks.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(session_settings(spark, _CONCURRENT_WRITERS_CONF))
        _unsorted_blocks[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _unsorted_lock:
            ref_count, exit_stack = _unsorted_blocks.pop(spark)
            if ref_count > 1:
                _unsorted_blocks[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lastro-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    It must be configured on a cluster. Only local sessions fall back to a temporary directory,
    which exists for the lifetime of the Python process.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope the output of `saved` and `checkpointed` to a `with` block and delete it on exit.

    Cleanup covers nested operators and `run_in_parallel` actions, and runs even if the block fails.
    DataFrames backed by these tables become invalid, so a job should return its published output.
    Yields a function that materializes a result in the outer scope, or permanently if there is none.
    """
    parent_scope = _scope.get()
    with Folder(spark, shared_folder(spark)).temporary("intermediates") as folder:
        token = _scope.set(folder)
        try:
            yield partial(_materialize, parent_scope)
        finally:
            _scope.reset(token)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory and return them with truncated lineage."""
    if _scope.get():
        return saved(rows)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def saved(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    Unlike a checkpoint, this supports column pruning and gives Spark size statistics for join
    planning. The files last until their `intermediates` block exits or the directory is cleared.
    """
    return _materialize(_scope.get(), rows, partition_by)


def _materialize(
    folder: str | None, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_work_path(spark, "saved")
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Apply `checkpointed` to independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, *(partial(checkpointed, df) for df in dfs)
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]

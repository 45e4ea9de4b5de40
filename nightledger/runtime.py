"""Utilities for Spark session setup, shared scratch storage and running independent actions concurrently."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Generated per process so that runs never share scratch files.
RUN_ID = uuid.uuid4().hex

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_parent_folder: ContextVar[str | None] = ContextVar("passing_parent", default=None)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on these settings or the time zone."""
    config = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("nightledger").config(map=config).getOrCreate()


def configure_worker_import_path() -> None:
    """Add the library's location on the driver to the workers' PYTHONPATH. Clusters also need ``--py-files``."""
    worker_env = SparkSession.active().sparkContext.environment
    paths = [
        *worker_env.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors can reach and which outlives them.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    if folder := spark.conf.get("spark.checkpoint.dir", None):
        return folder.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this run's subfolder of the checkpoint folder."""
    return f"{_temp_parent_folder.get() or _get_run_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folder, invalidating any DataFrames that read from it."""
    delete_temp_folder(spark, _get_run_folder(spark))


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a new scratch folder and delete the folder on exit."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        delete_temp_folder(spark, folder)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch folders created in the block by this thread or its ``run_concurrently`` actions."""
    with passing_folder(spark, "passing") as folder:
        token = _temp_parent_folder.set(folder)
        try:
            yield
        finally:
            _temp_parent_folder.reset(token)


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Like ``passing_scratch``, but also clean up each query's shuffle files as soon as it finishes.

    By default, shuffle files remain until JVM garbage collection. An explicit session setting takes precedence.
    """
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with passing_scratch(spark):
            yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)


def delete_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a randomly named folder created by this run. Never pass any other path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _get_run_folder(spark: SparkSession) -> str:
    return f"{get_checkpoint_folder(spark)}/nightledger-{RUN_ID}"


def write_table(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back. Compression defaults to the session's codec."""
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint folder.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "rows"), compression)


def get_table_size_bytes(df: DataFrame) -> int:
    """Return the total file size in bytes of a DataFrame read directly from storage."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.sql("SELECT 1").select()


def get_unique_column_name(rows: DataFrame, purpose: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{purpose}"
    while name in existing_names:
        name += "_"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs use capacity left idle by large ones.

    Results are returned in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

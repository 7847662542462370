"""Spark session configuration and shared storage for intermediate job data."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.errors import InvalidParameter
from tillbook.sources.filesystem import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

# These settings do not affect results, so the jobs also run in a session without them.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let adaptive query execution optimize every skewed join and coalesce small partitions of cached results.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A run generates more plans than the default codegen cache holds, and a stream repeats them in each micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Makes Spark delete shuffle files as soon as a query ends instead of waiting for garbage collection.
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

T = TypeVar("T")

# Scratch folders created so far in the innermost ``scratch_scope`` block.
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def session_builder(app_name: str = "tillbook") -> SparkSession.Builder:
    """Return a preconfigured session builder. The jobs do not require a specific time zone or ANSI mode."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise InvalidParameter(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_work_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint folder without creating it."""
    return f"{_shared_root(spark).rstrip('/')}/tillbook/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    folder = new_work_folder_path(spark, "scratch")
    FileSystem(spark, folder).make_scratch(folder)
    if (created_folders := _scratch_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created in this context and delete them on exit."""
    created_folders: list[str] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            FileSystem(spark, folder).remove_scratch(folder)


@contextmanager
def override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to a scratch folder and reading it back.

    The result survives executor loss, has its lineage truncated, and provides accurate size
    statistics for choosing downstream join strategies.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


def materialize_steps(
    spark: SparkSession, build_dataframe: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_dataframe`` and clean up its intermediate tables and shuffle files."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark), override_setting(spark, _DROP_SHUFFLE_FILES, "true"):
        return _write_and_reload(build_dataframe(), folder)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model weights. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]

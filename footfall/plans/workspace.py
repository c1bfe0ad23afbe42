"""Intermediate tables in the cluster's shared folder.

An intermediate result that is read several times, or that feeds the next iteration of a loop, is written
as Parquet under `spark.checkpoint.dir`. Unlike cached blocks it survives executor loss, and it gives
Spark accurate size statistics for choosing broadcast joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from footfall.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return context.getCheckpointDir()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create an empty subfolder of the shared folder and delete it when the context exits."""
    folder = _create_folder(spark)
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


def create_application_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    folder = _create_folder(spark)
    file_system, path = files.resolve_path(spark, folder)
    file_system.deleteOnExit(path)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder scoped to the enclosing `scratch_scope`, or to the application if there is none."""
    if (scope := _scope.get()) is not None:
        return scope.enter_context(temporary_folder(spark))
    return create_application_folder(spark)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Required for long-running streams."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch folder as Parquet and read it back with `spark` (default: the session of `df`)."""
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark)
    path = files.join(folder, "rows")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _delete_folder(df.sparkSession, _table_folders.pop(df))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty and prunes from joins and unions."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def _create_folder(spark: SparkSession) -> str:
    folder = files.join(get_shared_folder(spark), f"footfall-{uuid.uuid4().hex}")
    files.make_folder(spark, folder)
    return folder


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = files.resolve_path(spark, folder)
    file_system.delete(path, True)

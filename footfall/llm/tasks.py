"""Helpers for running NumPy and Arrow code over DataFrame partitions in slices of bounded size."""

import io
import pickle
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    pmod,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from footfall.llm.arrays import lengths_to_offsets, run_offsets
from footfall.plans.workspace import create_application_folder, materialize
from footfall.session import settings
from footfall.sources import files

# Slices of this size keep a task's working arrays small and mostly within the CPU cache.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty rows are also bounded.
ROW_BYTES = 256
# Sentinel that replaces null ids when ordering, so that they sort last.
MAX_ID = 2**63 - 1

_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def fingerprint(*columns: Column | str) -> Column:
    """Return a 16-byte hash of `columns`."""
    return unhex(
        concat(
            *(lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (0, 1))
        )
    )


def unpack_row(rows: DataFrame, *added_columns: str) -> DataFrame:
    """Expand the `row` struct into the original columns and append `added_columns`, replacing any of the same name."""
    original_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in original_columns), *added_columns
    )


def sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic training sample of up to `max_rows` rows. Expects distinct, materialized input."""
    sample_key = sampling_key(lit(max(rows.count(), 1)), *rows.columns)
    return (
        rows.where(sample_key < 2 * max_rows)
        .orderBy(sample_key, *rows.columns)
        .limit(max_rows)
    )


def sampling_key(rows: Column, *columns: Column | str) -> Column:
    """Hash `columns` modulo the row count `rows`. About n rows get a key below n, regardless of partitioning."""
    return pmod(xxhash64(*columns), rows)


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a table in the shared directory and clean up the upstream shuffle files."""
    with materialization_settings(rows.sparkSession):
        return materialize(rows)


def materialization_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the Spark settings used by `store`."""
    return settings(spark, _STORE_SETTINGS)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to the types in `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def serialize_model(model: object) -> bytes:
    """Pickle and compress a fitted model so that a task can return it."""
    return zlib.compress(pickle.dumps(model))


def deserialize_model(data: bytes) -> object:
    """Load a model serialized by `serialize_model`."""
    return pickle.loads(zlib.decompress(data))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `size` bytes or list elements in `column`."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        row_offsets = lengths_to_offsets(
            lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
        )[:-1]
        for start, end in pairwise(run_offsets(row_offsets // size)):
            yield batch.slice(start, end - start)


@contextmanager
def one_heap() -> Iterator[None]:
    """Temporarily switch Arrow to the system allocator that NumPy uses, and release unused memory on exit.

    Each allocator retains freed memory for reuse. Workers are reused across operators, so with two allocators
    a worker would hold the sum of their peak usage for its whole lifetime, even while idle.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    original_pool.release_unused()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        for pool in (original_pool, system_pool):
            pool.release_unused()


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each partition's record batches. It must yield lists of columns matching `schema`."""
    ship_package(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with one_heap():
            yield from (
                build_record_batch(columns, output_schema)
                for columns in compute(batches)
            )

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each group to produce the columns of `schema`. The caller must bound the group size."""
    ship_package(rows.sparkSession)
    output_schema = arrow_schema(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_record_batch(compute(group), output_schema)),
        schema,
    )


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    source: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of `schema` by applying `compute` to slices of the `source` column, without a shuffle.

    Nulls are passed to `compute` as empty values. New columns replace existing columns of the same name.
    """
    ship_package(rows.sparkSession)
    added_schema = StructType.fromDDL(schema)
    added_arrow_schema = arrow_schema(schema)
    fill_value = {"string": "", "binary": b""}.get(rows.select(source).dtypes[0][1], [])
    rows = (
        rows.withColumn(source, make_valid_utf8(source)) if fill_value == "" else rows
    )
    fields = rows.schema.fields + added_schema.fields
    source_index = [name.lower() for name in rows.columns].index(source)
    output_indices = list(
        {field.name.lower(): i for i, field in enumerate(fields)}.values()
    )
    # Use positional column names, since Spark would parse a dot in a name as nested field access.
    output_schema = StructType(
        [StructField(f"_{i}", fields[i].dataType) for i in output_indices]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with one_heap():
            for batch in slice_batches(batches, source_index, size):
                derived = build_record_batch(
                    compute(batch.column(source_index).fill_null(fill_value)),
                    added_arrow_schema,
                )
                columns = batch.columns + derived.columns
                yield pa.RecordBatch.from_arrays(
                    [columns[i] for i in output_indices], output_schema.names
                )

    renamed = rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))
    return renamed.mapInArrow(append_columns, output_schema).toDF(
        *(fields[i].name for i in output_indices)
    )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so that it need not be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        queue = [("footfall", resources.files("footfall"))]
        for name, entry in queue:
            if entry.is_dir():
                queue.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    file_system, path = files.resolve_path(
        spark,
        files.join(
            create_application_folder(spark), f"footfall-{uuid.uuid4().hex}.zip"
        ),
    )
    stream = file_system.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path.toString())
    _shipped_contexts.add(spark.sparkContext)

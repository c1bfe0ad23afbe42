"""Helpers for building small inputs and for comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.operators.requests import CATEGORY_PATH, PRODUCT_PATH, SEARCH_PATH
from footfall.sources import files
from footfall.sources.access_log import LINE_SCHEMA, parse_requests
from footfall.sources.dataset import TABLE_SCHEMAS

LOG_HEADER = "# app\tcustomer\tpath\targuments\ttime"
NOON = "2024-03-20 12:00:00"


def make_log_line(
    corp_id: object = "1",
    time: object = NOON,
    path: str = "/home",
    args: str = "",
    app: str = "/shop",
) -> str:
    return f"{app}\t{corp_id}\t{path}\t{args}\t{time}"


def click(corp_id: object, products: object, time: object = NOON) -> str:
    return make_log_line(corp_id, time, PRODUCT_PATH, f'["{products}"]')


def category_click(corp_id: object, parent_id: object, time: object = NOON) -> str:
    return make_log_line(
        corp_id, time, CATEGORY_PATH, f'[{{"parentID":{parent_id},"time":null}}]'
    )


def search(
    corp_id: object, keyword: str, time: object = NOON, group: object = 7
) -> str:
    return make_log_line(
        corp_id, time, SEARCH_PATH, f'[{corp_id},{group},"offer","{keyword}",null,1,15]'
    )


def make_line_rows(file_name: str, lines: Iterable[str]) -> list[tuple]:
    """Build `LINE_SCHEMA` rows for one log file, prepending the header comment."""
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate([LOG_HEADER, *lines], start=1)
    ]


def create_requests_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return parse_requests(table(spark, LINE_SCHEMA, make_line_rows("day.log", lines)))


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for table_name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


class StoppedError(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def stop_after_commit(count: int) -> Iterator[None]:
    """Abort the running job immediately after it commits `count` table updates."""
    commit_counter = itertools.count(1)
    original_mark_finished = files.mark_finished

    def mark_and_stop(spark: SparkSession, folder: str) -> None:
        original_mark_finished(spark, folder)
        if next(commit_counter) == count:
            raise StoppedError

    with mock.patch.object(files, "mark_finished", mark_and_stop):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each Parquet write inside the block, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def create_arrow_table(schema: str, data: Iterable[Sequence]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in data],
        to_arrow_schema(spark_schema),
    )


def table(spark: SparkSession, schema: str, data: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, data), schema)


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, sorted deterministically with nulls first."""
    return sort_rows(df.collect())


def sort_rows(data: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(_normalize_value, data), key=_sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has exactly the expected rows in any order, comparing floats to nine significant digits."""
    actual, expected = rows(df), sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all text part files under `folder`, ordered by file path."""
    return [
        line
        for file in sorted(folder.rglob("part-*"))
        for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so rounding errors do not determine row order."""
    exact_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [exact_keys, [value for value in row if isinstance(value, float)]]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

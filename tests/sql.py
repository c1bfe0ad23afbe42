"""Run reference SQL queries in DuckDB."""

import duckdb
from pyspark.sql import DataFrame

from footfall.sources.dataset import TABLE_SCHEMAS
from tests.support import assert_rows_equal


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL against the Parquet input tables in `data_dir`."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows_equal(df, expected.fetchall())

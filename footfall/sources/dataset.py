"""Schemas and readers for a folder of input tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.text import null_if_marker
from footfall.sources import files
from footfall.sources.access_log import LINE_SCHEMA
from footfall.sources.logs import TableLog

TABLE_SCHEMAS = {
    "log_lines": LINE_SCHEMA,
    "log_files": "file_name string, delivered_at timestamp_ntz",
    "activity_lines": "line_id bigint, line_text string",
    "interest_points": "corp_id string, product_id string, points bigint",
    "product_subscriptions": "corp_id string, product_id string, parent_id string",
    "product_catalog": "product_id string, parent_id string, product_name string",
    "company_names": "name_id bigint, company_name string",
    "lead_names": "lead_id bigint, lead_name string",
    "name_reviews": "review_id bigint, name_id_a bigint, name_id_b bigint, same_firm boolean, reviewed_on date",
    "partner_lines": LINE_SCHEMA,
    "robot_reviews": "review_id bigint, corp_id string, robot boolean, reviewed_on date",
}

_ID_COLUMNS = ("corp_id", "product_id", "parent_id")


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the schema of `table_name`, converting null markers in ID columns to null."""
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    return df.select(
        [null_if_marker(df[c]).alias(c) if c in _ID_COLUMNS else c for c in df.columns]
    )


@dataclass(frozen=True)
class Dataset:
    """The input tables in one folder."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return files.join(self.folder, f"{table_name}.parquet")

    def table(self, table_name: str) -> DataFrame:
        """Read one of the tables defined in `TABLE_SCHEMAS`."""
        return read_input(self.spark, self.path(table_name), table_name)

    def log(self) -> TableLog:
        """Return the access log."""
        return TableLog(self.table("log_lines"), self.path("log_lines"))

    def requests(self) -> DataFrame:
        """Return the parsed requests from the access log."""
        return self.log().requests()

    def interest(self) -> DataFrame:
        """Read `interest_points` as `(corp_id, product_id, score)`."""
        return self.table("interest_points").withColumnRenamed("points", "score")

"""A common interface for logs stored as text files or as a line table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    split,
    struct,
    transform,
)

from footfall.sources import access_log, text
from footfall.sources.files import resolve_path


class Log(Protocol):
    """A log source. `only` restricts a read to the named files, so incremental loads avoid a full scan."""

    def lines(self, only: Sequence[str] | None = None) -> DataFrame:
        """Return the log lines as a line table."""

    def requests(self, only: Sequence[str] | None = None) -> DataFrame:
        """Return the parsed requests, each with its `file_name`."""

    def files(self) -> DataFrame:
        """Return the `file_name` of each non-empty file, with its size in `bytes` or `lines`, whichever is known."""

    def folder(self) -> str:
        """Return the normalized, fully qualified base path for file names, or an empty string if unknown."""

    def days_observed(self, day_folders: bool = False) -> int:
        """Count one day per non-empty file. With `day_folders`, a subfolder holds one day's parts and counts once."""
        return access_log.count_days(self.files(), day_folders).first()["n_files"]


@dataclass(frozen=True)
class TextLog(Log):
    """A log read from a folder, a single file or a glob pattern."""

    spark: SparkSession
    path: str

    def lines(self, only: Sequence[str] | None = None) -> DataFrame:
        return access_log.read_log_lines(self.spark, self.path, only)

    def requests(self, only: Sequence[str] | None = None) -> DataFrame:
        return access_log.read_access_log(self.spark, self.path, only=only)

    def files(self) -> DataFrame:
        return text.list_files(self.spark, self.path).withColumn(
            "lines", lit(None).cast("long")
        )

    def folder(self) -> str:
        return text.base_folder(self.spark, self.path)


@dataclass(frozen=True)
class TableLog(Log):
    """A log backed by a line table, with an optional storage path."""

    table: DataFrame
    path: str = ""

    def lines(self, only: Sequence[str] | None = None) -> DataFrame:
        return (
            self.table
            if only is None
            else self.table.filter(col("file_name").isin(*only))
        )

    def requests(self, only: Sequence[str] | None = None) -> DataFrame:
        return access_log.parse_requests(self.lines(only))

    def files(self) -> DataFrame:
        counts_df = self.table.groupBy("file_name").count()
        return counts_df.select(
            "file_name",
            lit(None).cast("long").alias("bytes"),
            col("count").alias("lines"),
        )

    def folder(self) -> str:
        return (
            self.path and resolve_path(self.table.sparkSession, self.path)[1].toString()
        )


def get_delivered_files(files_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the rows of `files_df` listed in `deliveries_df`, either by `file_name` or by an ancestor folder.

    Adds each file's latest `delivered_at`, and `listed_as`, the name that delivery was listed under.
    """
    path_parts = split("file_name", "/")
    path_prefixes = explode(
        transform(
            path_parts,
            lambda _, depth: array_join(F.slice(path_parts, 1, depth + 1), "/"),
        )
    )
    manifest_df = deliveries_df.select(
        col("file_name").alias("listed_as"), "delivered_at"
    )
    matched_df = files_df.withColumn("listed_as", path_prefixes).join(
        manifest_df, "listed_as"
    )
    latest_df = matched_df.groupBy(files_df.columns).agg(
        F.max(struct("delivered_at", "listed_as")).alias("delivery")
    )
    return latest_df.select(*files_df.columns, "delivery.*")


def get_arrived_files(
    log: Log, known_files_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Apply `get_delivered_files` to the files in the log or in `known_files_df`, keeping the latter's columns.

    Deliveries with no files in the log yet are excluded. A folder delivery also covers known files that
    are no longer in the folder, so that they can be retracted.
    """
    all_files_df = (
        log.files()
        .select("file_name", lit(True).alias("is_there"))
        .join(known_files_df, "file_name", "full")
    )
    delivered_df = get_delivered_files(all_files_df, deliveries_df)
    return delivered_df.join(
        delivered_df.filter("is_there").select("listed_as"), "listed_as", "left_semi"
    ).drop("is_there")


def collect_file_names(files_df: DataFrame) -> list[str]:
    """Collect sorted file names, given one row per file. Like any scan's file listing, they fit in driver memory."""
    return files_df.agg(sort_array(collect_list("file_name"))).first()[0]

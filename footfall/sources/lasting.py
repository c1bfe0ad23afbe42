"""Persistent Parquet tables with atomic, idempotent writes, safe for jobs that may fail or be replayed.

Each commit is one ordinary Spark write to a new subfolder, `commit=<number>-<kind>-<label>-<attempt>`.
Readers only load completed subfolders, so commits are atomic. The label is an idempotency key: a
write is skipped if its label is already committed. Nothing is overwritten or renamed, so object
stores are supported too. A table supports only one writer at a time.

A table instance lists its folder once. Each write attempt also records its name in `_attempts/<number>`,
so the cost of discovering new commits does not grow with the commit history.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize, create_empty_df
from footfall.session import settings
from footfall.sources import files

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_COMMIT_FOLDER = re.compile(
    r"commit=(?P<number>\d+)-(?P<kind>full|part|from(?P<first>\d+))-(?P<label>\w+)-\w+"
)


class Commit(NamedTuple):
    """A completed write. It supersedes earlier commits from number `first` onward, so readers can skip them."""

    number: int
    first: int
    label: str
    folder: str


class _CommittedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._stored_schema = StructType.fromDDL(schema)
        self._commits: list[Commit] = []
        self._listing = Lock()

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        with self._listing:
            if not self._commits:
                self._commits = self._parse(
                    files.finished_subfolders(self.spark, self.path)
                )
            while self._commits and (
                new_commits := self._finished_attempts(self._commits[-1].number + 1)
            ):
                self._commits += new_commits
            return list(self._commits)

    def labels(self) -> list[str]:
        """Return the labels of the completed commits, oldest first."""
        return [commit.label for commit in self.commits()]

    def changes(self, *labels: str) -> DataFrame:
        """Return the rows written by the commits with the given labels."""
        label_set = set(labels)
        return self._read(
            commit.folder for commit in self.commits() if commit.label in label_set
        ).drop("commit")

    def _write(
        self,
        df: DataFrame,
        label: str,
        kind: str = "part",
        partition_by: Sequence[str] = (),
    ) -> None:
        if not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"a label is made of letters, digits and underscores: {label!r}"
            )
        commits = self.commits()
        if any(commit.label == label for commit in commits):
            return
        commit_number = commits[-1].number + 1 if commits else 0
        folder_name = f"commit={commit_number:010d}-{kind}-{label}-{uuid.uuid4().hex}"
        files.make_folder(
            self.spark, files.join(self._attempts(commit_number), folder_name)
        )
        output_df = df.select(self._stored_schema.names).to(self._stored_schema)
        output_df.write.partitionBy(*partition_by).parquet(
            files.join(self.path, folder_name)
        )
        files.mark_finished(self.spark, files.join(self.path, folder_name))

    def _read(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders, including a `commit` column that sorts in commit order."""
        schema = StructType(list(self._stored_schema)).add("commit", "string")
        if not (folders := list(folders)):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .select(schema.names)
        )

    def _attempts(self, commit_number: int) -> str:
        return files.join(self.path, "_attempts", str(commit_number))

    def _finished_attempts(self, commit_number: int) -> list[Commit]:
        attempts = self._parse(
            files.list_folder(self.spark, self._attempts(commit_number))
        )
        return [
            commit
            for commit in attempts
            if files.is_finished(self.spark, commit.folder)
        ]

    def _parse(self, folder_names: Iterable[str]) -> list[Commit]:
        commits = []
        for match in filter(None, map(_COMMIT_FOLDER.fullmatch, folder_names)):
            first = (
                0 if match["kind"] == "full" else int(match["first"] or match["number"])
            )
            commits.append(
                Commit(
                    int(match["number"]),
                    first,
                    match["label"],
                    files.join(self.path, match[0]),
                )
            )
        return commits


class AppendTable(_CommittedTable):
    """An append-only table, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._partition_by = partition_by
        self._partition_folders: dict[str, list[str]] = defaultdict(list)
        self._commits_indexed = 0

    def append(self, df: DataFrame, label: str, *, regroup: bool = True) -> None:
        """Append rows, unless this label is already committed.

        Rows are rebalanced by the partition column to avoid small files. Input that is already
        partitioned this way can skip the shuffle with `regroup=False`.
        """
        if self._partition_by:
            output_df = df.hint("rebalance", self._partition_by) if regroup else df
            self._write(output_df, label, partition_by=[self._partition_by])
        else:
            self._write(df, label)

    def read(self) -> DataFrame:
        """Return a snapshot of all rows. Later commits do not affect the returned DataFrame."""
        return self._read(commit.folder for commit in self.commits()).drop("commit")

    def read_partitions(self, values: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing files in others. Format `values` as in partition folder names."""
        for commit in self.commits()[self._commits_indexed :]:
            for name in files.list_folder(self.spark, commit.folder):
                self._partition_folders[name].append(files.join(commit.folder, name))
            self._commits_indexed += 1
        folder_names = [f"{self._partition_by}={value}" for value in values]
        return self._read(
            folder for name in folder_names for folder in self._partition_folders[name]
        ).drop("commit")

    def read_versions(self, versions: Iterable[tuple[str, str]]) -> DataFrame:
        """Read the rows for each `(commit label, partition value)` pair without opening any other files."""
        partitions_by_label = defaultdict(set)
        for label, value in versions:
            partitions_by_label[label].add(f"{self._partition_by}={value}")
        folders = (
            files.join(commit.folder, name)
            for commit in self.commits()
            if commit.label in partitions_by_label
            for name in sorted(
                partitions_by_label[commit.label].intersection(
                    files.list_folder(self.spark, commit.folder)
                )
            )
        )
        return self._read(folders).drop("commit")


class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per non-null key.

    Each commit stores only the changed rows, and reads return the latest version of each key. When a read
    would merge more than `compact_after` commits, the newest are compacted into one. Compaction is
    size-tiered: an older commit is included only if it is no larger than the newer ones combined, so the
    whole table is rewritten once its deltas are as large as its base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, path, f"{schema}, removed boolean")
        self._key = list(key)
        self._columns = self._stored_schema.names[:-1]
        self._values = [name for name in self._columns if name not in key]
        self._compact_after = compact_after

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `within`, which holds a subset of the key columns."""
        return (
            self._latest(self._live_commits(), within)
            .filter(~col("removed"))
            .select(self._columns)
        )

    def apply(self, changes_df: DataFrame, label: str) -> None:
        """Delete the rows of `changes_df` that are flagged `removed` and upsert the rest, compacting if needed."""
        self._write(changes_df, label)
        if len(live_commits := self._live_commits()) > self._compact_after:
            sizes = [
                files.get_folder_size(self.spark, commit.folder)
                for commit in live_commits
            ]
            start = len(live_commits) - 2
            while start and sizes[start - 1] <= sum(sizes[start:]):
                start -= 1
            compacted_df = self._latest(live_commits[start:]).filter(
                lit(start > 0) | ~col("removed")
            )
            self._write(
                compacted_df,
                f"compacted_{live_commits[-1].number}",
                f"from{live_commits[start].first}" if start else "full",
            )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert rows, replacing existing rows with the same keys."""
        self.apply(df.withColumn("removed", lit(False)), label)

    def add(self, increments_df: DataFrame, label: str) -> None:
        """Increment each key's stored values by the amounts in `increments_df`."""
        increments_df = materialize(increments_df.select(self._columns))
        combined_df = self.read(within=increments_df.select(self._key)).unionByName(
            increments_df
        )
        self.upsert(
            combined_df.groupBy(self._key).agg(
                *[F.sum(name).alias(name) for name in self._values]
            ),
            label,
        )

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the entire table contents with `df`."""
        self._write(df.withColumn("removed", lit(False)), label, "full")

    def sync(self, df: DataFrame, label: str, within: DataFrame | None = None) -> None:
        """Update the table, or the subset matching `within`, to equal `df`, writing only the differences."""
        # A non-null struct shows that the key exists on that side of the join, even without value columns.
        value_struct = struct(lit(True).alias("_present"), *self._values)
        old, new = col("_old"), col("_new")
        joined_df = self.read(within).select(*self._key, value_struct.alias("_old"))
        joined_df = joined_df.join(
            df.select(*self._key, value_struct.alias("_new")), self._key, "full"
        )
        changed_df = joined_df.filter(~old.eqNullSafe(new)).withColumn(
            "_row", coalesce(new, old)
        )
        self.apply(
            changed_df.select(*self._key, "_row.*", new.isNull().alias("removed")),
            label,
        )

    def _latest(
        self, commits: Sequence[Commit], within: DataFrame | None = None
    ) -> DataFrame:
        versions_df = self._read(commit.folder for commit in commits)
        if within is not None:
            versions_df = skew_aware_join(
                versions_df, within, within.columns, "left_semi"
            )
        if len(commits) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self._key).orderBy(desc("commit"))
            )
            versions_df = versions_df.withColumn("_age", version_rank).filter(
                col("_age") == 1
            )
        return versions_df

    def _live_commits(self) -> list[Commit]:
        live_commits: list[Commit] = []
        for commit in reversed(self.commits()):
            if not live_commits or commit.number < live_commits[0].first:
                live_commits.insert(0, commit)
        return live_commits


class BatchTable:
    """A table loaded in named batches, such as files, where reloading a batch replaces its rows.

    A ledger holds one row per batch, keyed by its first column, with the ID of the load containing the
    batch's current rows. The ledger is written last, so rows from an interrupted load are never visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        ledger_schema: str,
        partition_by: str | None = None,
    ):
        self._batch = StructType.fromDDL(ledger_schema).names[0]
        self._rows = AppendTable(
            spark, files.join(path, "rows"), f"{schema}, load_id string", partition_by
        )
        self._ledger = KeyedTable(
            spark,
            files.join(path, "ledger"),
            f"{ledger_schema}, load_id string",
            [self._batch],
        )

    def replace(self, batches_df: DataFrame, rows_df: DataFrame) -> None:
        """Replace the contents of the batches in `batches_df` with `rows_df` and record them in the ledger."""
        load_id = uuid.uuid4().hex
        self._rows.append(rows_df.withColumn("load_id", lit(load_id)), load_id)
        self._ledger.upsert(batches_df.withColumn("load_id", lit(load_id)), load_id)

    def ledger(self) -> DataFrame:
        """Return one row per loaded batch."""
        return self._ledger.read().drop("load_id")

    def read(self) -> DataFrame:
        """Return the current rows of all batches, joined to the ledger. Fully superseded loads are not read."""
        ledger_df = self._ledger.read()
        return skew_aware_join(
            self._rows_named_in(ledger_df), ledger_df, [self._batch, "load_id"]
        ).drop("load_id")

    def _rows_named_in(self, ledger_df: DataFrame) -> DataFrame:
        return self._rows.changes(*ledger_df.agg(collect_set("load_id")).first()[0])


class FolderPerBatchTable(BatchTable):
    """A `BatchTable` that skips superseded batches on read, even if others from the same load are current.

    Each load is partitioned by batch, so batch keys must be alphanumeric.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, ledger_schema: str):
        super().__init__(
            spark,
            path,
            schema,
            ledger_schema,
            partition_by=StructType.fromDDL(ledger_schema).names[0],
        )

    def replace(self, batches_df: DataFrame, rows_df: DataFrame) -> None:
        # Even a tiny batch needs its own file, so stop AQE from coalescing many of them into one write task.
        with settings(
            rows_df.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
        ):
            super().replace(batches_df, rows_df)

    def versions(self) -> list[tuple[str, str]]:
        """Return the current `(load_id, batch)` version of each batch, in load order."""
        current_versions = self._ledger.read().select("load_id", self._batch).collect()
        load_order = {
            load_id: index for index, load_id in enumerate(self._rows.labels())
        }
        return sorted(
            map(tuple, current_versions), key=lambda version: load_order[version[0]]
        )

    def rows(self, versions: Iterable[tuple[str, str]] | None = None) -> DataFrame:
        """Read the given `versions`, or all current ones, without joining in the ledger columns."""
        return self._rows.read_versions(
            self.versions() if versions is None else versions
        ).drop("load_id")

    def _rows_named_in(self, ledger_df: DataFrame) -> DataFrame:
        return self._rows.read_versions(
            ledger_df.select("load_id", self._batch).collect()
        )

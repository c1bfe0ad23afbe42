"""The shared type-ahead score table, written by all scoring jobs and used for all rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    when,
)

from footfall.operators import search
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize
from footfall.sources import files
from footfall.sources.lasting import AppendTable, FolderPerBatchTable

# Maximum number of files a reader has to aggregate on top of a stored subtotal.
LOOSE_FILES = 32

_SCORES = "file_key string, prefix string, score double"
_LEDGER = "file_key string, path string, log_folder string, listed_as string, as_of timestamp_ntz"
_TOTALS = "prefix string, score double, batches long"


class ScoreTable:
    """Stores the latest scores for each log file as a snapshot at their `as_of` time.

    Files are keyed by full path, whether a job referenced them by listed name, path or directory.
    Rescoring a file replaces all of its previous rows, and superseded rows are never read again.
    Each run commits atomically: an interrupted run leaves none of its files visible.

    To avoid aggregating the full history on read, a run stores a subtotal whenever more than `LOOSE_FILES` files
    have accumulated. Rescoring a file invalidates any subtotal that covers it, and readers fall back to an earlier
    one. Scores are never subtracted, so removing one leaves no floating-point error.
    """

    def __init__(self, spark: SparkSession, path: str, must_exist: bool = False):
        if must_exist and not files.exists(spark, path):
            raise FileNotFoundError(f"no score table at {path}")
        if files.exists(spark, files.join(path, "ledger")):
            raise FileExistsError(
                f"score table of a version before 0.3; score the logs into a new folder: {path}"
            )
        self._table = FolderPerBatchTable(
            spark, files.join(path, "scorings"), _SCORES, _LEDGER
        )
        self._subtotals = AppendTable(spark, files.join(path, "subtotals"), _TOTALS)

    def replace(
        self, log_folder: str, scored_files: DataFrame, scores: DataFrame
    ) -> DataFrame:
        """Overwrite the scores of `scored_files` with `(file_name, prefix, score)` rows and return the `totals`.

        `scored_files` has one row per `file_name`, with its `listed_as` name and `as_of` time.
        """
        path = concat(lit(_folder_prefix(log_folder)), "file_name")
        file_key = substring(sha2(path, 256), 1, 32)
        entries = scored_files.withColumns(
            {"file_key": file_key, "path": path, "log_folder": lit(log_folder)}
        )
        self._table.replace(
            entries, scores.select(file_key.alias("file_key"), "prefix", "score")
        )
        versions = self._table.versions()
        if len(versions) - self._summed(versions) > LOOSE_FILES:
            self._subtotals.append(
                self._totals_of(versions), _subtotal_label(versions, len(versions))
            )
        return self._totals_of(versions)

    def files_below(self, log_folder: str) -> DataFrame:
        """Return the relative `file_name` of each scored file under `log_folder`."""
        path_prefix = _folder_prefix(log_folder)
        entries = self._table.ledger().filter(col("path").startswith(path_prefix))
        return entries.select(
            substr("path", lit(len(path_prefix) + 1)).alias("file_name")
        )

    def totals(self) -> DataFrame:
        """Return `(prefix, score, batches)`: the total score and number of contributing files per prefix."""
        return self._totals_of(self._table.versions())

    def charts(
        self, deliveries: DataFrame | None = None, k: int = 10, starts_with: str = ""
    ) -> DataFrame:
        """Rank prefixes after each of the `deliveries` or, by default, after each scoring in `as_of` order."""
        ledger = self._table.ledger()
        if deliveries is None:
            file_mapping = deliveries = materialize(_with_chart_names(ledger))
        else:
            file_mapping = materialize(_match_listed_names(ledger, deliveries))
        grouped = skew_aware_join(
            self._table.rows(), file_mapping, ["file_key"]
        ).groupBy("file_name", "prefix")
        latest = deliveries.groupBy("file_name").agg(
            F.max("delivered_at").alias("delivered_at")
        )
        return search.rank_prefixes_per_delivery(
            grouped.agg(F.sum("score").alias("score")), latest, k, starts_with
        )

    def _totals_of(self, versions: list[tuple[str, str]]) -> DataFrame:
        n_covered = self._summed(versions)
        scores = self._table.rows(versions[n_covered:]).select(
            "prefix", "score", lit(1).alias("batches")
        )
        if n_covered:
            scores = scores.union(
                self._subtotals.changes(_subtotal_label(versions, n_covered))
            )
        return scores.groupBy("prefix").agg(
            F.sum("score").alias("score"), F.sum("batches").alias("batches")
        )

    def _summed(self, versions: list[tuple[str, str]]) -> int:
        """Return how many current versions, oldest first, are covered by the latest valid subtotal."""
        labels = set(self._subtotals.labels())
        counts = range(len(versions), 0, -1)
        return next(
            (count for count in counts if _subtotal_label(versions, count) in labels), 0
        )


def _subtotal_label(versions: list[tuple[str, str]], count: int) -> str:
    """Label the first `count` versions by last load and count, so replacing any of them invalidates the label."""
    return f"{versions[count - 1][0]}_{count}"


def _folder_prefix(log_folder: str) -> str:
    return f"{log_folder}/" if log_folder else ""


def _with_chart_names(ledger: DataFrame) -> DataFrame:
    """Label each file's ranking with its listed name, qualified by log directory if several logs share that name."""
    name_window = Window.partitionBy("listed_as")
    is_unambiguous = F.min("log_folder").over(name_window) == F.max("log_folder").over(
        name_window
    )
    name = when(is_unambiguous, col("listed_as")).otherwise(
        concat_ws("/", "log_folder", "listed_as")
    )
    return ledger.select(
        "file_key", name.alias("file_name"), col("as_of").alias("delivered_at")
    )


def _match_listed_names(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Map each file to the listed `file_name`, if any, that matches it or one of its parent directories.

    Listed names are relative to an unknown base directory. Each is resolved against the `root` closest to the
    log directory of a matching file. If a file matches several names, the closest is used, then the latest.
    """
    segments = split("path", "/")
    first = col("first")
    last = col("last")

    def join_segments(start: Column, end: Column) -> Column:
        return array_join(F.slice(segments, start, end - start + 1), "/")

    spans = ledger.withColumn("first", explode(sequence(lit(1), size(segments))))
    candidates = spans.withColumn(
        "last", explode(sequence(first, size(segments)))
    ).select(
        "file_key",
        join_segments(lit(1), first - 1).alias("root"),
        join_segments(first, last).alias("file_name"),
        F.abs(first - 1 - size(split("log_folder", "/"))).alias("distance"),
    )
    matches = candidates.join(deliveries, "file_name")
    matches = matches.withColumn(
        "distance", F.min("distance").over(Window.partitionBy("file_name", "root"))
    )
    matches = matches.withColumn(
        "nearest", F.min("distance").over(Window.partitionBy("file_name"))
    )
    best_match = F.max(struct(-col("distance"), "delivered_at", "file_name"))[
        "file_name"
    ]
    return (
        matches.filter(col("distance") == col("nearest"))
        .groupBy("file_key")
        .agg(best_match.alias("file_name"))
    )

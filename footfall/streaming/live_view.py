"""Shared streaming infrastructure: the file source, checkpointing and exactly-once updates."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from footfall.plans.sizing import limit_task_size
from footfall.plans.workspace import materialize, scratch_scope
from footfall.session import settings
from footfall.sources import files
from footfall.sources.access_log import LINE_SCHEMA


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and sizing options for a streaming query.

    With a trigger `interval`, such as `5 minutes`, the query runs indefinitely; otherwise it stops after
    processing the available data. `state_partitions` defaults to the session's shuffle partitions and
    cannot be changed after the first run.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None
    state_partitions: int | None = None


CATCH_UP = StreamOptions()

# Keep state on disk instead of the heap, and checkpoint only the changelog after each batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_line_stream(
    spark: SparkSession, input_path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet line tables that arrive anywhere under `input_path`."""
    # By default, Spark ignores files modified more than a week before the newest file it has seen.
    reader = spark.readStream.schema(LINE_SCHEMA).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_path)


def collect_batch_days(batch_df: DataFrame) -> list[str]:
    """Collect the distinct `day` values in a batch, for partition pruning."""
    return batch_df.agg(collect_set("day").cast("array<string>")).first()[0]


class LiveView(ABC):
    """A streaming materialized view whose tables and checkpoint are stored under `folder`.

    Table writes are idempotent by batch label, so a batch replayed after an interruption skips the tables
    it already committed to. The remaining tables receive exactly what the original attempt would have written.
    """

    state_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, lines_df: DataFrame) -> DataFrame:
        """Define the streaming transformation. Aggregations emit only the rows updated by each batch."""
        return lines_df

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Prepare a micro-batch of the transformed stream for `update`. Subclasses may aggregate it first.

        Materializing the batch runs its stateful operators exactly once, even if every table skips it, and
        moves it to the main session, where adaptive query execution is enabled.
        """
        return materialize(batch_df, self.spark)

    @abstractmethod
    def update(self, batch_df: DataFrame, label: str) -> None:
        """Apply one prepared batch to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""

    def start(
        self, lines_df: DataFrame, options: StreamOptions = CATCH_UP
    ) -> StreamingQuery:
        """Start the query on any stream of log lines, resuming from the checkpoint."""
        checkpoint_path = self.path("_progress")
        if not files.exists(self.spark, checkpoint_path) and files.is_non_empty_folder(
            self.spark, self.folder
        ):
            # Batch IDs would restart at 0, and the tables would skip the new batches as replays.
            raise FileExistsError(
                f"output folder has content but no saved progress: {self.folder}"
            )
        trigger = (
            {"processingTime": options.interval}
            if options.interval
            else {"availableNow": True}
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(options.state_partitions)}
            if options.state_partitions
            else {}
        )
        writer = (
            self.transform(lines_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        with settings(self.spark, {**self.state_settings, **partition_conf}):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )

    def follow(self, input_path: str, options: StreamOptions = CATCH_UP) -> DataFrame:
        """Process lines arriving in `input_path` until the query terminates, then return the result."""
        # Input splits are sized using the main session's settings at the start of each batch.
        with limit_task_size(self.spark):
            self.start(
                read_line_stream(self.spark, input_path, options.max_files_per_batch),
                options,
            ).awaitTermination()
        return self.read()

    def path(self, name: str) -> str:
        """Return the path of one of the view's tables."""
        return files.join(self.folder, name)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The stream's session pins shuffle partitions to the state partition count, regardless of batch size.
        stream_session = batch_df.sparkSession
        shuffle_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
        adaptive_conf = {
            "spark.sql.shuffle.partitions": shuffle_partitions,
            "spark.sql.adaptive.enabled": "true",
        }
        with scratch_scope(), limit_task_size(self.spark):
            with settings(stream_session, adaptive_conf), limit_task_size(
                stream_session
            ):
                prepared_df = self.prepare(batch_df)
            self.update(prepared_df, f"batch_{batch_id}")

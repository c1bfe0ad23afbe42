"""Resumable multi-stage jobs."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from footfall.plans.workspace import scratch_scope
from footfall.sources import files
from footfall.sources.text import list_files

log = logging.getLogger(__name__)


class StagedRun:
    """A resumable run in which each stage writes a subdirectory of `output` and completed stages are skipped.

    The output directory stores fingerprints of the `input_paths`, the names and sizes of their files, and
    the other `arguments`. A run with different fingerprints is rejected, since its stages would be
    inconsistent with the completed ones. A missing input is allowed unless a stage still needs it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        input_paths: Sequence[str],
        *arguments: object,
    ):
        self.spark = spark
        self._output = output
        self._records = [
            self._record("_arguments", (*input_paths, *arguments), "other arguments")
        ]
        for index, path in enumerate(input_paths):
            if files.glob_exists(spark, path):
                listing_hash = (
                    list_files(spark, path)
                    .agg(bit_xor(xxhash64("file_name", "bytes")))
                    .first()[0]
                )
                self._records.append(
                    self._record(
                        f"_input-{index}", listing_hash, f"other files in {path}"
                    )
                )

    def folder(self, name: str) -> str:
        """Return the output directory of a stage."""
        return files.join(self._output, name)

    def is_finished(self, name: str) -> bool:
        """Return whether a stage has finished writing its output."""
        return files.is_finished(self.spark, self.folder(name))

    def stage(self, name: str, write: Callable[[str], object]) -> str:
        """Call `write` with the stage's directory unless the stage is complete, and return the directory.

        Partial output from an interrupted run is kept for inspection under the `_unfinished`
        prefix, which Spark's readers ignore.
        """
        stage_dir = self.folder(name)
        if self.is_finished(name):
            log.info("stage %s is already finished", name)
            return stage_dir
        if files.exists(self.spark, stage_dir):
            files.rename(
                self.spark,
                stage_dir,
                self.folder(f"_unfinished-{name}-{uuid.uuid4().hex}"),
            )
        with scratch_scope():
            write(stage_dir)
        for marker_path in self._records:
            files.make_folder(self.spark, marker_path)
        files.mark_finished(self.spark, stage_dir)
        return stage_dir

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage that writes the result of `compute` as Parquet, then read it back."""
        return self.spark.read.parquet(
            self.stage(name, lambda path: compute().write.parquet(path))
        )

    def _record(self, name: str, value: object, mismatch_reason: str) -> str:
        """Return the marker directory path for the hash of `value`. Raise if `name` holds a different hash."""
        marker_path = files.join(
            self.folder(name), hashlib.sha256(repr(value).encode()).hexdigest()
        )
        if files.exists(self.spark, self.folder(name)) and not files.exists(
            self.spark, marker_path
        ):
            raise FileExistsError(
                f"output folder holds a run with {mismatch_reason}: {self._output}"
            )
        return marker_path

"""Task size limits for memory-intensive operations."""

import re
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from footfall.session import settings

# Target compressed bytes read per task, from files or from a shuffle.
TASK_BYTES = 16 * 2**20
# AQE coalesces small partitions but does not split large ones for a sort or an aggregation.
_LEAST_PARTITIONS = 512

_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_WIDTH_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes so larger inputs use more tasks. Stricter session settings are preserved.

    Spark sizes tasks by compressed bytes, and log data takes ten times as much space once sorted or grouped.
    """
    overrides = {
        key: str(TASK_BYTES)
        for key in _SIZE_KEYS
        if not _is_within_task_limit(spark.conf.get(key, None))
    }
    if (
        int(
            spark.conf.get(_WIDTH_KEY, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        < _LEAST_PARTITIONS
    ):
        overrides[_WIDTH_KEY] = str(_LEAST_PARTITIONS)
    return settings(spark, overrides)


def _is_within_task_limit(size: str | None) -> bool:
    match = re.fullmatch(r"(\d+)([km]?)b?", (size or "").strip().lower())
    return (
        bool(match)
        and int(match[1]) * {"": 1, "k": 2**10, "m": 2**20}[match[2]] <= TASK_BYTES
    )

"""Tests that memory-intensive stages scale their task count with input size, even with few shuffle partitions."""

import uuid
from collections.abc import Callable, Iterator
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from footfall.operators.engagement import navigation_flows
from footfall.operators.traffic import traffic_rollup
from footfall.plans import sizing
from footfall.session import settings
from footfall.sources.access_log import LINE_SCHEMA, parse_requests
from footfall.streaming.ingest import DistinctRequests
from footfall.streaming.live_view import StreamOptions, read_line_stream
from tests.support import make_line_rows, make_log_line, rows, table

NUM_CUSTOMERS = 5000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def lines(spark) -> Iterator[DataFrame]:
    """Yield a single-partition log large enough to need many tasks, with the session set to two shuffle partitions."""
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, low_parallelism_conf), mock.patch.object(
        sizing, "TASK_BYTES", 8192
    ):
        yield table(
            spark,
            LINE_SCHEMA,
            make_line_rows(
                "day.log",
                [make_log_line(customer) for customer in range(NUM_CUSTOMERS)] * 2,
            ),
        ).coalesce(1)


def get_max_shuffle_tasks(spark, job_group: str) -> int:
    """Return the maximum number of tasks that read a single shuffle in the job group."""
    tracker = spark.sparkContext.statusTracker()
    stage_ids_per_job = [
        list(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    return max(
        tracker.getStageInfo(max(stage_ids)).numTasks
        for stage_ids in stage_ids_per_job
        if len(stage_ids) > 1
    )


def collect_with_max_shuffle_tasks(
    spark, build_df: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return rows(build_df()), get_max_shuffle_tasks(spark, job_group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(
    ("own", "inside"), [("1m", "1m"), ("1g", str(sizing.TASK_BYTES))]
)
def test_limit_task_size_keeps_smaller_limit_and_restores_original(spark, own, inside):
    with settings(spark, {MAX_PARTITION_BYTES_KEY: own}):
        with sizing.limit_task_size(spark):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == inside
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_traffic_rollup_distributes_customers_across_many_tasks(spark, lines):
    actual, num_tasks = collect_with_max_shuffle_tasks(
        spark, lambda: traffic_rollup(parse_requests(lines)).select("hits", "customers")
    )
    assert actual == [(2 * NUM_CUSTOMERS, NUM_CUSTOMERS)] * 4
    assert num_tasks > 8


def test_navigation_flows_sorts_requests_across_many_tasks(spark, lines):
    actual, num_tasks = collect_with_max_shuffle_tasks(
        spark,
        lambda: navigation_flows(parse_requests(lines)).select("moves", "customers"),
    )
    assert actual == [(NUM_CUSTOMERS, NUM_CUSTOMERS)] * 3
    assert num_tasks > 8


def test_large_micro_batch_uses_more_tasks_than_state_partitions(
    spark, lines, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    view = DistinctRequests(spark, str(tmp_path / "view"))
    lines.write.parquet(input_dir)
    file_counts, original_update = [], view.update

    def count_files_and_update(batch: DataFrame, label: str) -> None:
        file_counts.append(len(batch.inputFiles()))
        original_update(batch, label)

    with mock.patch.object(view, "update", count_files_and_update):
        view.start(
            read_line_stream(spark, input_dir), StreamOptions(state_partitions=1)
        ).awaitTermination()
    assert rows(view.read().select("received", "kept")) == [
        (2 * NUM_CUSTOMERS, NUM_CUSTOMERS)
    ]
    assert min(file_counts) > 8

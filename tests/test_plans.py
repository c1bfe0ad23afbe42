"""Tests for the shared query plan helpers, mainly on skewed data where one key has a third of the rows."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    least,
    lit,
    md5,
    spark_partition_id,
    when,
)

from footfall.plans.joins import skew_aware_join, salted_join
from footfall.plans.ranking import (
    top_k_unseen,
    number_repeated_rows,
    number_rows,
    top_k,
)
from footfall.plans.workspace import (
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from footfall.session import settings
from tests.support import assert_rows_equal, get_executed_plan, rows, table

# Lower the thresholds so that Spark plans a small table as if it were far too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def create_skewed_df(spark, num_rows: int):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    payload = md5(col("id").cast("string"))
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), "id", payload.alias("load")
    )


def largest_task_share(df) -> float:
    sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("load"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_skew_aware_join_splits_hot_key_unlike_plain_join_to_aggregate(spark):
    facts = create_skewed_df(spark, 60_000)
    totals = facts.groupBy("key").count()
    with settings(spark, LARGE_SCALE_CONF):
        assert largest_task_share(facts.join(totals, "key")) > 1 / 3
        assert largest_task_share(skew_aware_join(facts, totals, ["key"])) < 0.1
        regrouped = (
            skew_aware_join(facts, totals, ["key"], "left")
            .groupBy("key")
            .agg(F.max("load"), F.max("count"))
        )
        assert "skew=true" in get_executed_plan(regrouped)


def test_salted_join_distributes_hot_key_without_losing_rows(spark):
    left = spark.range(3000).select(lit(0).alias("key"), lit(3000).alias("size"), "id")
    right = left.limit(100).withColumnRenamed("id", "load")
    with settings(spark, LARGE_SCALE_CONF):
        joined = salted_join(
            materialize(left), materialize(right), ["key"], "size", col("id")
        )
        assert rows(joined.agg(count("*"), count_distinct("id", "load"))) == [
            (300_000, 300_000)
        ]
        assert largest_task_share(joined) < 0.3


def test_top_k_limits_groups_before_shuffle(spark):
    top_rows = top_k(create_skewed_df(spark, 300), ["key"], [desc("id")], 2)
    assert rows(top_rows.filter("key < 2").select("key", "place", "id")) == [
        (0, 1, 297),
        (0, 2, 294),
        (1, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top_rows)


def test_number_rows_handles_groups_spanning_partitions(spark):
    with settings(spark, LARGE_SCALE_CONF):
        per_group = number_rows(create_skewed_df(spark, 9000), ["key"], ["id"]).select(
            "id", "seq", "group_rows"
        )
        assert_rows_equal(
            per_group,
            [(i, 1, 1) if i % 3 else (i, i // 3 + 1, 3000) for i in range(9000)],
        )
        overall = number_rows(create_skewed_df(spark, 9000), [], [desc("id")]).select(
            "id", "seq"
        )
        assert_rows_equal(overall, [(i, 9000 - i) for i in range(9000)])
    assert len(per_group.inputFiles()) > 8 and len(overall.inputFiles()) > 8


def test_duplicate_rows_are_numbered_across_tasks(spark):
    duplicates = spark.range(20_000).select(
        lit(0).alias("key"), least("id", lit(3)).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = number_repeated_rows(duplicates, ["key"], ["value"])
    assert_rows_equal(numbered, [(0, min(i, 3), i + 1, 20_000) for i in range(20_000)])


def test_top_k_unseen_skips_all_seen_entries(spark):
    lists = table(
        spark,
        "list int, entry int, seq bigint",
        [(1, i, i) for i in range(1, 5003)] + [(2, 1, 1)],
    )
    readers = table(
        spark,
        "reader string, list int",
        [("new", 1), ("keen", 1), ("picky", 1), ("done", 2), ("lost", 3)],
    )
    seen = [("keen", i) for i in range(1, 5002)] + [
        ("picky", 2),
        ("picky", 9),
        ("done", 1),
    ]
    top_unseen = top_k_unseen(
        lists, readers, table(spark, "reader string, entry int", seen), ["list"], 2
    )
    expected = [
        ("keen", 1, 5002),
        ("new", 1, 1),
        ("new", 2, 2),
        ("picky", 1, 1),
        ("picky", 2, 3),
    ]
    assert rows(top_unseen.select("reader", "place", "entry")) == expected


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_path = Path(urlparse(create_scratch_folder(spark)).path)
    with scratch_scope():
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert outer_path.exists() and not inner_path.exists()


def test_release_accepts_only_materialized_dataframes(spark):
    materialized = materialize(spark.range(3))
    file = Path(urlparse(materialized.inputFiles()[0]).path)
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(file)))
    assert file.exists()
    release(materialized)
    assert not file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_settings_restores_both_set_and_unset_keys(spark):
    original_conf = spark.conf.getAll
    with settings(spark, {**LARGE_SCALE_CONF, "footfall.unknown": "1"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "32"
    assert spark.conf.getAll == original_conf

"""Distributed ranking and row numbering that avoid moving a whole group or table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from footfall.plans.joins import skew_aware_join
from footfall.plans.sizing import limit_task_size
from footfall.plans.workspace import materialize

# Long row sequences are generated in blocks of this size, so Spark can distribute them across tasks.
_ROWS_PER_BLOCK = 4096


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in every map task before the shuffle, so each task shuffles at most
    `k` rows of a hot group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `seq`, the 1-based row number within each group, and `group_rows`, the group size.

    With no `keys` the whole table is one group. Rows are range-partitioned, so a large group is
    sorted by many tasks. `order_by` should be unique per row, since ties land in the same partition.
    """
    return _number_sorted_rows(_range_sort(df, *keys, *order_by), keys)


def number_repeated_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number rows like `number_rows`, allowing any number of duplicates. Keeps only the key and sort columns.

    Duplicates are aggregated into counts and split into blocks that different tasks can sort and expand.
    """
    counts = df.groupBy(*keys, *order_by).agg(count("*").alias("_count"))
    block_starts = sequence(lit(0), col("_count") - 1, lit(_ROWS_PER_BLOCK))
    blocks = _range_sort(
        counts.withColumn("_block", explode(block_starts)), *keys, *order_by, "_block"
    )
    copy_numbers = sequence(
        lit(1), least(col("_count") - col("_block"), lit(_ROWS_PER_BLOCK))
    )
    return _number_sorted_rows(
        blocks.withColumn("_copy", explode(copy_numbers)).select(*keys, *order_by), keys
    )


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Return `(*keys, before, after)` with the `value` of consecutive rows in each group. `value` must be non-null.

    A group of n rows yields n + 1 pairs, since it is padded with null at both ends. Large groups are paired
    within each partition in parallel, and only the partition boundary values are brought into one task.
    """
    with limit_task_size(df.sparkSession):
        sorted_df = materialize(
            _with_partition_position(
                _range_sort(df, *keys, *order_by).select(*keys, value.alias("after"))
            )
        )
    partition_window = Window.partitionBy(*keys, "_slice")
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    local_pairs = sorted_df.select(
        *keys,
        lag("after").over(partition_window.orderBy("_position")).alias("before"),
        "after",
    )
    boundaries = sorted_df.groupBy(*keys, "_slice").agg(
        min_by("after", "_position").alias("after"),
        max_by("after", "_position").alias("_last"),
    )
    boundaries = boundaries.withColumns(
        {
            "before": lag("_last").over(group_window),
            "_next": lead("_slice").over(group_window),
        }
    )
    start_pair = struct("before", "after")
    end_pair = struct(col("_last").alias("before"), lit(None).alias("after"))
    boundary_pairs = when(col("_next").isNull(), array(start_pair, end_pair)).otherwise(
        array(start_pair)
    )
    return local_pairs.filter(col("before").isNotNull()).union(
        boundaries.select(*keys, inline(boundary_pairs))
    )


def top_k_unseen(
    ranked_lists: DataFrame,
    users: DataFrame,
    seen: DataFrame,
    list_keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the top `k` unseen items from each user's list, with their rank in `place`.

    `seen` has two columns, a user and an item. `users` has one row per user with the `list_keys` of
    their list, and `ranked_lists` numbers the items of each list in `seq`. Many users may share one
    long list. For a user who has seen n items, the result lies within the first n + k positions, so
    only those are joined and the cost is linear in the size of `seen`.
    """
    user_column, item_column = seen.columns
    seen_counts = seen.groupBy(user_column).agg(count("*").alias("_seen"))
    max_rank = coalesce("_seen", lit(0)) + k
    block_start = col("_block")
    candidate_ranks = (
        users.join(seen_counts, user_column, "left")
        .withColumn("_block", explode(sequence(lit(1), max_rank, lit(_ROWS_PER_BLOCK))))
        .repartition(user_column, "_block")
        .withColumn(
            "seq",
            explode(
                sequence(
                    block_start, least(max_rank, block_start + _ROWS_PER_BLOCK - 1)
                )
            ),
        )
        .select(*users.columns, "seq")
    )
    unseen = skew_aware_join(candidate_ranks, ranked_lists, [*list_keys, "seq"]).join(
        seen, [user_column, item_column], "left_anti"
    )
    return top_k(unseen, [user_column], ["seq"], k).drop("seq")


def _range_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def _with_partition_position(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
    )


def _number_sorted_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number range-sorted rows using offsets, so the window only processes one row per group and partition."""
    sorted_df = materialize(_with_partition_position(df))
    partition_stats = sorted_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        *keys,
        "_slice",
        (F.sum("_rows").over(group_window) - col("_last")).alias("_offset"),
        F.sum("_rows").over(full_group_window).alias("group_rows"),
    )
    with_offsets = skew_aware_join(sorted_df, materialize(offsets), [*keys, "_slice"])
    return with_offsets.select(
        *df.columns, (col("_position") + col("_offset")).alias("seq"), "group_rows"
    )

"""Joins that handle data skew, where one key accounts for a large share of the rows.

Neither join forces a broadcast; Spark chooses one when its statistics show that a side is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
)

# Target number of rows per salt bucket for each key in a many-to-many join.
LANE_ROWS = 256


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup_df`, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if no other operator, such as an
    adjacent aggregation on the same keys, shares the join's shuffles. Adding a derived join key
    keeps the shuffles separate, so a hot key is always split.
    """
    key_hash = F.hash(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group_size: str,
    left_salt: Column,
    right_salt: Column | None = None,
) -> DataFrame:
    """Perform a salted inner join for keys that have many rows on both sides.

    The skew is in the join's output rather than its input, so AQE cannot detect it. On both sides, the
    `group_size` column must hold the size of each key's group. Large groups are split into salt buckets:
    a salted row is hashed to one bucket, and a row with a null salt is replicated to all of them. For
    each key, exactly one side must have non-null salts.
    """
    n_partitions = get_shuffle_partitions(left)
    n_buckets = least(floor(col(group_size) / LANE_ROWS) + 1, lit(n_partitions)).cast(
        "int"
    )
    join_keys = [*keys, group_size, "_lane"]

    def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
        buckets = when(salt.isNull(), sequence(lit(0), n_buckets - 1)).otherwise(
            array(pmod(F.hash(salt), n_buckets))
        )
        return df.withColumn("_lane", explode(buckets)).repartition(
            n_partitions, *join_keys
        )

    return (
        apply_salt(left, left_salt)
        .join(apply_salt(right, lit(right_salt)).hint("merge"), join_keys)
        .drop("_lane")
    )

"""Weighted set index for similarity joins.

A *record* is any entity with a set of items, such as a customer's products or a name's tokens. The
input has one row per record and distinct item:

    id, item     the record ID and one of its items
    weight       the item's weight, which is the same in every record
    repeats      occurrences in the record; all count towards its total, but only one towards an overlap
    popularity   the number of records containing the item (document frequency)

Data skew is handled in two ways. Records with identical items are deduplicated into one *set*, so a
large group of duplicates is compared once. Each set is stored in *chunks* of bounded size, so a record
that accounts for a large share of the rows is never collected in a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.plans.joins import LANE_ROWS, skew_aware_join, get_shuffle_partitions
from footfall.plans.workspace import materialize, release

CHUNK_ITEMS = 64
SET_COLUMNS = ("set_id", "copies", "total", "n_chunks")

# Popularity thresholds for each record's cumulative weights, used to bound `remaining` across chunks.
_POPULARITY_LEVELS = [8**power for power in range(1, 9)]


@dataclass(frozen=True)
class SetIndex:
    """Index of the distinct sets in a collection of records.

    `members` has one row per record: its `id`, the `set_id` (the smallest id with the same items)
    and the number of `copies` of that set. `chunks` has the `SET_COLUMNS`, the `chunk` number and
    its `entries`. With a set's items sorted by ascending popularity, an entry's `remaining` is an
    upper bound on the weight of its own item and all later ones; it is exact for single-chunk sets.

    A *pairs* DataFrame has the `SET_COLUMNS` of two sets, suffixed with `_a` and `_b`.
    """

    members: DataFrame
    chunks: DataFrame

    def entries(self, *chunk_columns: Column) -> DataFrame:
        """Return one row per set and item, plus any `chunk_columns`, which are evaluated per chunk."""
        return (
            self.chunks.select(*SET_COLUMNS, *chunk_columns, "entries")
            .select("*", inline("entries"))
            .drop("entries")
        )

    def among(self, pairs: DataFrame) -> "SetIndex":
        """Filter the chunks to the sets in `pairs`, to avoid shuffling the whole index for a few pairs."""
        set_ids = materialize(
            pairs.select(
                explode(array("set_id_a", "set_id_b")).alias("set_id")
            ).distinct()
        )
        return SetIndex(
            self.members, skew_aware_join(self.chunks, set_ids, ["set_id"], "left_semi")
        )

    def with_items(self, slices: DataFrame, side: str, how: str = "inner") -> DataFrame:
        """Join each `slice_pairs` row to the chunk containing its slice, adding `items_<side>` and `weights_<side>`."""
        chunks = self.chunks.select(
            "set_id",
            "chunk",
            col("entries.item").alias("items"),
            col("entries.weight").alias("weights"),
        )
        keyed_slices = slices.withColumn(
            f"chunk_{side}", col("slice") % col(f"n_chunks_{side}")
        )
        return skew_aware_join(
            keyed_slices,
            with_suffix(chunks, side),
            [f"set_id_{side}", f"chunk_{side}"],
            how,
        )

    def with_records(self, pairs: DataFrame) -> DataFrame:
        """Expand each pair of sets into all pairs of distinct member records, `id_a` and `id_b`.

        A set with one record needs no lookup, as its `set_id` is the record ID. Other sets are joined to batches
        of their record IDs, and the batch pairs are repartitioned before exploding to spread the output over tasks.
        """
        batch_id = pmod(F.hash("id"), ceil(col("copies") / LANE_ROWS)).alias("bundle")
        duplicates = self.members.filter(col("copies") > 1)
        batches = duplicates.groupBy("set_id", batch_id).agg(
            collect_list("id").alias("ids")
        )
        for side in "ab":
            pairs = skew_aware_join(
                pairs, with_suffix(batches, side), [f"set_id_{side}"], "left"
            )
        pairs = pairs.repartition(
            get_shuffle_partitions(pairs),
            "set_id_a",
            "set_id_b",
            "bundle_a",
            "bundle_b",
        )
        for side in "ab":
            record_id = explode(coalesce(f"ids_{side}", array(f"set_id_{side}")))
            pairs = pairs.withColumn(f"id_{side}", record_id).drop(
                f"ids_{side}", f"bundle_{side}"
            )
        return pairs.filter(col("id_a") != col("id_b"))


def index_sets(items: DataFrame, chunk_items: int = CHUNK_ITEMS) -> SetIndex:
    """Deduplicate records into sets and split each set into chunks of up to roughly `chunk_items` items."""
    items = materialize(items)
    weight = col("weight")
    popularity = col("popularity")
    # The 128-bit fingerprint is independent of row order, so it can be aggregated map-side.
    fingerprint_columns = ["size", "print_high", "print_low"]
    records = items.groupBy("id").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("item", "repeats")).alias("print_high"),
        bit_xor(xxhash64("repeats", "item")).alias("print_low"),
        F.sum(weight * col("repeats")).alias("total"),
        F.sum(weight).alias("shareable"),
        array(
            *[F.sum(when(popularity < level, weight)) for level in _POPULARITY_LEVELS]
        ).alias("below_level"),
    )
    sets = records.groupBy(fingerprint_columns).agg(
        F.min("id").alias("set_id"), count("*").alias("copies")
    )
    n_chunks = _chunk_count(col("size"), chunk_items)
    members = materialize(
        skew_aware_join(records, sets, fingerprint_columns)
        .withColumns(
            {
                "n_chunks": n_chunks,
                "below_level": when(n_chunks > 1, col("below_level")),
            }
        )
        .drop(*fingerprint_columns)
    )

    chunk_window = Window.partitionBy("set_id", "chunk").orderBy(popularity, "item")
    min_preceding_weight = greatest(
        F.sum(weight).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight,
        *[
            when(popularity >= level, get("below_level", i))
            for i, level in enumerate(_POPULARITY_LEVELS)
        ],
    )
    entries = (
        skew_aware_join(items, members.filter(col("id") == col("set_id")), ["id"])
        .withColumn("chunk", assign_item_bucket(col("item"), col("n_chunks")))
        .withColumn("remaining", col("shareable") - min_preceding_weight)
    )
    index = SetIndex(
        members.select("id", "set_id", "copies"), _materialize_chunks(entries)
    )
    release(items)
    return index


def index_lists(
    item_lists: DataFrame,
    add_weights: Callable[[DataFrame], DataFrame],
    chunk_items: int = CHUNK_ITEMS,
) -> SetIndex:
    """Build an index like `index_sets` from one `(id, items)` row per record, which is known to fit in a task.

    `add_weights` adds `weight` and `popularity` to a DataFrame with an `item` column. Records are deduplicated
    before exploding, exploded items are materialized only as chunks, and `remaining` is always exact.
    """
    records = item_lists.filter(F.size("items") > 0).select(
        "id", sort_array("items").alias("items")
    )
    sets = records.groupBy("items").agg(
        F.min("id").alias("set_id"), count("*").alias("copies")
    )
    members = materialize(skew_aware_join(records, sets, ["items"]))
    representatives = members.filter(col("id") == col("set_id"))
    occurrences = add_weights(
        representatives.select("set_id", "copies", explode("items").alias("item"))
    ).repartition("set_id")
    items = occurrences.groupBy("set_id", "copies", "item", "weight", "popularity").agg(
        count("*").alias("repeats")
    )

    suffix_window = Window.partitionBy("set_id").orderBy(
        desc("popularity"), desc("item")
    )
    full_set_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = items.withColumns(
        {
            "remaining": F.sum("weight").over(suffix_window),
            "total": F.sum(col("weight") * col("repeats")).over(full_set_window),
            "n_chunks": _chunk_count(count("*").over(full_set_window), chunk_items),
        }
    )
    chunks = _materialize_chunks(
        entries.withColumn("chunk", assign_item_bucket(col("item"), col("n_chunks")))
    )
    return SetIndex(members.select("id", "set_id", "copies"), chunks)


def assign_item_bucket(item: Column, n_buckets: Column) -> Column:
    """Hash an item into one of `n_buckets` buckets."""
    return pmod(xxhash64(item), n_buckets).cast("int")


def slice_pairs(pairs: DataFrame) -> DataFrame:
    """Explode each pair into `n_slices` rows, one per `slice` (item hash bucket) in which its sets are compared.

    Chunk counts are powers of two, so using the larger of the two counts puts each slice within exactly
    one chunk of either set. Nearly all pairs have a single slice.
    """
    with_slice_count = pairs.withColumn(
        "n_slices", greatest("n_chunks_a", "n_chunks_b")
    )
    return with_slice_count.withColumn(
        "slice", explode(sequence(lit(0), col("n_slices") - 1))
    )


def with_suffix(df: DataFrame, side: str) -> DataFrame:
    """Append `_<side>` to the name of every column."""
    return df.toDF(*[f"{name}_{side}" for name in df.columns])


def swapped_name(name: str) -> str:
    """Swap a column name's `_a` or `_b` suffix. Names with neither suffix are returned unchanged."""
    return name[:-2] + {"_a": "_b", "_b": "_a"}.get(name[-2:], name[-2:])


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair of distinct sets in both directions, and each self-pair once."""
    forward = struct(*pairs.columns)
    backward = struct(*[col(swapped_name(name)).alias(name) for name in pairs.columns])
    is_self_pair = col("set_id_a") == col("set_id_b")
    return pairs.select(
        inline(when(is_self_pair, array(forward)).otherwise(array(forward, backward)))
    )


def _chunk_count(size: Column, chunk_items: int) -> Column:
    return F.pow(2, ceil(log2(ceil(size / chunk_items)))).cast("int")


def _materialize_chunks(entries: DataFrame) -> DataFrame:
    entry = struct("item", "weight", "popularity", "remaining")
    return materialize(
        entries.groupBy(*SET_COLUMNS, "chunk").agg(collect_list(entry).alias("entries"))
    )

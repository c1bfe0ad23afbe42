"""Product weights, similarity and PageRank derived from customer interest scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    struct,
)

from footfall.functions.distance import rarity_weight
from footfall.operators.interest import holdings
from footfall.operators.set_index import index_sets
from footfall.operators.similarity import (
    dice_within,
    find_matching_sets,
    expand_to_record_pairs,
)
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize

# Number of PageRank iterations between materializations, which keep query plans and lineage short.
_STEPS_PER_PLAN = 4
_EDGES_PER_CHUNK = 1024


def product_weights(interest: DataFrame) -> DataFrame:
    """Return `(product_id, freq, weight)`. `freq` is the holders' total score; a lower `freq` gives a higher weight."""
    return product_totals(holdings(interest)).drop("holders")


def product_totals(holdings_df: DataFrame) -> DataFrame:
    """Aggregate holdings into `holders`, `freq` and `weight` per product."""
    totals = holdings_df.groupBy("product_id").agg(
        count("*").alias("holders"), F.sum("score").alias("freq")
    )
    return totals.withColumn("weight", rarity_weight(col("freq")))


def similar_products(
    interest: DataFrame, max_distance: float = 0.5, min_shared: int = 2
) -> DataFrame:
    """Return product pairs whose holder sets are within `max_distance` (Dice) and overlap by at least `min_shared`."""
    rule = dice_within(max_distance, min_shared)
    holdings_df = holdings(interest)
    products_per_customer = holdings_df.groupBy("corp_id").agg(
        count("*").alias("popularity")
    )
    index = index_sets(
        skew_aware_join(holdings_df, products_per_customer, ["corp_id"]).select(
            col("product_id").alias("id"),
            col("corp_id").alias("item"),
            lit(1.0).alias("weight"),
            lit(1).alias("repeats"),
            "popularity",
        )
    )
    matches = find_matching_sets(index, rule).withColumn(
        "shared", col("shared").cast("long")
    )
    pairs = expand_to_record_pairs(index, matches, "shared", "distance")
    return pairs.withColumnsRenamed({"id_a": "product_a", "id_b": "product_b"})


def product_walk_rank(
    interest: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the bipartite customer-product graph and return `(product_id, walk_rank, holders)`.

    Each node distributes its rank across its edges in proportion to their scores, so click volume alone
    gives a customer no extra influence. Product ranks depend only on the previous iteration's customer
    ranks and vice versa, so each iteration computes only the side that the final result depends on.
    """
    holdings_df = materialize(holdings(interest))
    nodes = {
        id_col: materialize(_node_totals(holdings_df, id_col))
        for id_col in ("corp_id", "product_id")
    }
    src_col, dst_col = (
        ("corp_id", "product_id") if steps % 2 else ("product_id", "corp_id")
    )
    edges = {
        src: materialize(_chunk_outgoing_edges(holdings_df, nodes[src], src, dst))
        for src, dst in ((src_col, dst_col), (dst_col, src_col))
    }
    initial_rank = 1 / max(sum(df.count() for df in nodes.values()), 1)
    ranks = nodes[src_col].select(src_col, lit(initial_rank).alias("walk_rank"))
    next_rank = (1 - damping) * initial_rank + damping * F.sum(
        col("walk_rank") * col("share")
    )
    for step in range(1, steps + 1):
        contributions = skew_aware_join(edges[src_col], ranks, [src_col]).select(
            "walk_rank", inline("links")
        )
        ranks = contributions.groupBy(dst_col).agg(next_rank.alias("walk_rank"))
        if step % _STEPS_PER_PLAN == 0:
            ranks = materialize(ranks)
        src_col, dst_col = dst_col, src_col
    product_ranks = ranks.join(nodes["product_id"], "product_id")
    return product_ranks.select(
        "product_id", "walk_rank", col("degree").alias("holders")
    )


def _node_totals(holdings_df: DataFrame, id_col: str) -> DataFrame:
    return holdings_df.groupBy(id_col).agg(
        count("*").alias("degree"), F.sum("score").alias("strength")
    )


def _chunk_outgoing_edges(
    holdings_df: DataFrame, nodes: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Group each node's outgoing edges into bounded `links` arrays, so iterations join per chunk instead of per edge."""
    chunk_id = pmod(F.hash(dst_col), ceil(col("degree") / _EDGES_PER_CHUNK))
    edge = struct(dst_col, (col("score") / col("strength")).alias("share"))
    by_chunk = skew_aware_join(holdings_df, nodes, [src_col]).groupBy(src_col, chunk_id)
    return by_chunk.agg(collect_list(edge).alias("links")).select(src_col, "links")

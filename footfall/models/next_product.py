"""Learn customer preferences and recommend new products to every customer.

Customers who click the same products are clustered together (the `taste` column), and each cluster ranks all
products its members click. A popularity ranking is the fallback when a cluster yields too few candidates. Every
step is linear in the number of customer-product pairs: customers and products are never compared pairwise.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    desc,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
)

from footfall.functions.clock import timestamp_ntz_literal
from footfall.operators.requests import filter_valid_timestamps
from footfall.plans.joins import skew_aware_join
from footfall.plans.ranking import top_k_unseen, number_rows, top_k
from footfall.plans.workspace import materialize, release
from footfall.sources import files

MODEL_SCHEMAS = {
    "members": "corp_id string, taste string",
    "rankings": "taste string, product_id string, affinity double, seq bigint",
    "popular": "product_id string, seq bigint",
}

_CUSTOMER_PRODUCT_KEYS = ["corp_id", "product_id"]
# Votes are fixed-point integers in this unit, so summation order cannot affect tie-breaking.
_VOTE_UNIT = 1e-6


def learned_recommendations(
    clicks: DataFrame, cutoff: datetime, output: str, k: int = 10
) -> DataFrame:
    """Recommend `k` unclicked products per customer, based on the `clicks` before `cutoff`.

    Returns `(corp_id, place, product_id, affinity)`. Writes `model`, `recommendations` and a `report`
    comparing the model's hit rate on later clicks with a popularity baseline.
    """
    pairs = materialize(
        filter_valid_timestamps(clicks)
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(count_if(col("ts") < timestamp_ntz_literal(cutoff)).alias("clicks"))
    )
    history = pairs.filter(col("clicks") > 0)
    holdout = skew_aware_join(
        pairs.filter(col("clicks") == 0),
        history.select("corp_id").distinct(),
        ["corp_id"],
    )
    model_path = files.join(output, "model")
    train(history, model_path)
    fallback = materialize(recommend_popular_products(history, model_path, k))
    recommendations = files.write_parquet(
        recommend(history, model_path, fallback, k),
        files.join(output, "recommendations"),
    )
    files.write_parquet(
        compute_hit_rates(holdout, model=recommendations, popular=fallback),
        files.join(output, "report"),
    )
    return recommendations


def train(history: DataFrame, model_path: str, steps: int = 4) -> None:
    """Train on the total `clicks` per customer and product, and save the model.

    Clusters are found by label propagation. Each product starts with its own label; customers and products
    then alternately adopt the label with the highest total edge weight. Edges of very active customers
    and very popular products are down-weighted.
    """
    customer_degrees = history.groupBy("corp_id").agg(count("*").alias("products"))
    product_degrees = materialize(
        history.groupBy("product_id").agg(count("*").alias("clickers"))
    )
    preference = log1p("clicks") / sqrt("products") / _VOTE_UNIT
    weights = ceil(preference).alias("liking"), ceil(
        preference / F.pow("clickers", 0.25)
    ).alias("vote")
    edges = materialize(
        skew_aware_join(
            skew_aware_join(history, customer_degrees, ["corp_id"]),
            product_degrees,
            ["product_id"],
        ).select(*_CUSTOMER_PRODUCT_KEYS, *weights)
    )

    members = materialize(
        _propagate_labels(edges.withColumn("taste", col("product_id")), "corp_id")
    )
    for _ in range(steps):
        product_labels = _propagate_labels(
            skew_aware_join(edges, members, ["corp_id"]), "product_id"
        )
        previous_members = members
        members = materialize(
            _propagate_labels(
                skew_aware_join(edges, product_labels, ["product_id"]), "corp_id"
            )
        )
        release(previous_members)

    affinities = skew_aware_join(edges, members, ["corp_id"]).groupBy(
        "taste", "product_id"
    )
    affinities = affinities.agg((F.sum("liking") * _VOTE_UNIT).alias("affinity"))
    model_tables = {
        "members": members,
        "rankings": number_rows(
            affinities, ["taste"], [desc("affinity"), "product_id"]
        ).drop("group_rows"),
        "popular": number_rows(
            product_degrees, [], [desc("clickers"), "product_id"]
        ).select("product_id", "seq"),
    }
    for name, df in model_tables.items():
        files.write_parquet(df, files.join(model_path, name))
    release(edges, members, product_degrees)


def recommend_popular_products(
    history: DataFrame, model_path: str, k: int
) -> DataFrame:
    """Return each customer's top `k` unclicked products, ranked by how many customers clicked them."""
    popular = _load(history.sparkSession, model_path, "popular")
    return top_k_unseen(
        popular,
        history.select("corp_id").distinct(),
        history.select(_CUSTOMER_PRODUCT_KEYS),
        [],
        k,
    )


def recommend(
    history: DataFrame, model_path: str, fallback: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top `k` unclicked products from their cluster, padded from `fallback` at affinity 0."""
    rankings, members = (
        _load(history.sparkSession, model_path, table_name)
        for table_name in ("rankings", "members")
    )
    by_cluster = top_k_unseen(
        rankings, members, history.select(_CUSTOMER_PRODUCT_KEYS), ["taste"], k
    ).select(*_CUSTOMER_PRODUCT_KEYS, "affinity")
    by_popularity = fallback.select(
        *_CUSTOMER_PRODUCT_KEYS, lit(0.0).alias("affinity"), "place"
    )
    candidates = (
        by_cluster.unionByName(by_popularity, allowMissingColumns=True)
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(F.max("affinity").alias("affinity"), F.min("place").alias("popular_place"))
    )
    top_candidates = top_k(
        candidates,
        ["corp_id"],
        [desc("affinity"), asc_nulls_last("popular_place"), "product_id"],
        k,
    )
    return top_candidates.select("corp_id", "place", "product_id", "affinity")


def compute_hit_rates(holdout: DataFrame, **recommendations: DataFrame) -> DataFrame:
    """Return one row with the number of `customers` in `holdout` and a hit rate for each of the `recommendations`.

    The hit rate is the fraction of those customers who clicked at least one product recommended to them.
    """
    for name, df in recommendations.items():
        holdout = holdout.join(
            df.select(*_CUSTOMER_PRODUCT_KEYS, lit(1).alias(name)),
            _CUSTOMER_PRODUCT_KEYS,
            "left",
        )
    customers = holdout.groupBy("corp_id").agg(
        *[F.max(name).alias(name) for name in recommendations]
    )
    rates = [
        try_divide(count(name), count("*")).alias(f"{name}_hit_rate")
        for name in recommendations
    ]
    return customers.agg(count("*").alias("customers"), *rates)


def _propagate_labels(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the `taste` label with the most votes for each customer or product."""
    vote_totals = edges.groupBy(node_col, "taste").agg(F.sum("vote").alias("votes"))
    return vote_totals.groupBy(node_col).agg(
        F.max(struct("votes", "taste"))["taste"].alias("taste")
    )


def _load(spark: SparkSession, model_path: str, table_name: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMAS[table_name]).parquet(
        files.join(model_path, table_name)
    )

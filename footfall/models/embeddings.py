"""Low-dimensional product embeddings, in which products held by similar customers are close together.

Uses iterated random projection (Chen et al., "Fast and Accurate Network Embeddings via
Very Sparse Random Projection", CIKM 2019). Each step is a join and a sum with map-side aggregation, so
a product held by every customer costs no more per row than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    get,
    lit,
    sqrt,
    xxhash64,
    zip_with,
)

from footfall.operators.interest import holdings
from footfall.operators.products import product_totals
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize
from footfall.sources import files


def product_embeddings(
    interest: DataFrame, output: str, dimensions: int = 32, iterations: int = 2
) -> DataFrame:
    """Write and return `(product_id, holders, embedding)`, with a unit vector for every held product.

    Product vectors are initialised pseudo-randomly. Each iteration sets a customer's vector to the normalised
    mean of their products, down-weighting popular ones, and a product's to the normalised mean of its holders.
    """
    holdings_df = holdings(interest)
    edges = materialize(
        skew_aware_join(
            holdings_df, product_totals(holdings_df), ["product_id"]
        ).select("corp_id", "product_id", "holders")
    )
    initial_vector = array(
        *[xxhash64("product_id", lit(i)) / 2.0**63 for i in range(dimensions)]
    )
    products = (
        edges.select("product_id").distinct().withColumn("vector", initial_vector)
    )
    for _ in range(iterations):
        edges_with_vectors = skew_aware_join(edges, products, ["product_id"])
        customers = _mean_direction(
            edges_with_vectors, "corp_id", 1 / sqrt("holders"), dimensions
        )
        products = _mean_direction(
            skew_aware_join(edges, customers, ["corp_id"]),
            "product_id",
            lit(1.0),
            dimensions,
        )
    vectors = products.join(
        edges.select("product_id", "holders").distinct(), "product_id"
    )
    return files.write_parquet(
        vectors.select(
            "product_id",
            "holders",
            col("vector").cast("array<float>").alias("embedding"),
        ),
        output,
    )


def _mean_direction(
    df: DataFrame, key: str, weight: Column, dimensions: int
) -> DataFrame:
    weighted = df.withColumn("weight", weight)
    sums = [F.sum(get("vector", i) * col("weight")) for i in range(dimensions)]
    l2_norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    summed = (
        weighted.groupBy(key)
        .agg(array(*sums).alias("vector"))
        .withColumn("length", l2_norm)
    )
    unit_vector = zip_with(
        "vector", array_repeat("length", dimensions), lambda x, norm: x / norm
    )
    return summed.select(key, unit_vector.alias("vector"))

"""Queries about products: their clicks, subscriptions, weights and relationships."""

from pyspark.sql import DataFrame, SparkSession

from footfall.models import embeddings
from footfall.operators import bundles, interest, products
from footfall.operators.report_order import (
    click_target_sort_key,
    add_report_row_numbers,
)
from footfall.plans.workspace import create_scratch_folder
from footfall.queries.definitions import (
    EVENTS,
    NEIGHBOURS,
    SUBSCRIPTIONS,
    null_if_marker_sql,
)
from footfall.sources import files
from footfall.sources.dataset import Dataset


def ordered_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's clicks per product and category, with rows numbered in report order."""
    return add_report_row_numbers(
        interest.click_counts(Dataset(spark, data_dir).requests()),
        "corp_id",
        click_target_sort_key(),
    )


ORDERED_CLICK_REPORT_SQL = f"""WITH {EVENTS}
SELECT row_number() OVER (ORDER BY strlen(corp_id), corp_id, strlen(target), target) AS seq, * EXCLUDE (target)
FROM (SELECT *, concat(product_id, chr(9), parent_id) AS target FROM click_counts)"""


def subscription_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers, idle subscribers, subscriber clicks and non-subscriber clicks per product."""
    dataset = Dataset(spark, data_dir)
    return interest.subscription_usage(
        dataset.requests(), dataset.table("product_subscriptions")
    )


SUBSCRIPTION_USAGE_SQL = f"""WITH {EVENTS}, {SUBSCRIPTIONS},
subscribed AS (
    SELECT DISTINCT corp_id, product_id, true AS subscribes FROM subscriptions
    WHERE corp_id IS NOT NULL AND product_id IS NOT NULL)
SELECT product_id, count(subscribes) AS subscribers, count(*) FILTER (clicks IS NULL) AS idle_subscribers,
       coalesce(sum(clicks) FILTER (subscribes), 0)::BIGINT AS subscribed_clicks,
       coalesce(sum(clicks) FILTER (subscribes IS NULL), 0)::BIGINT AS other_clicks
FROM subscribed FULL JOIN (FROM click_counts WHERE product_id IS NOT NULL) USING (corp_id, product_id) GROUP BY ALL"""


def subscription_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three products that each customer clicks regularly but does not subscribe to."""
    dataset = Dataset(spark, data_dir)
    return interest.subscription_suggestions(
        dataset.requests(), dataset.table("product_subscriptions")
    )


SUBSCRIPTION_SUGGESTIONS_SQL = f"""WITH {EVENTS}, {SUBSCRIPTIONS},
habits AS (
    SELECT corp_id, product_id, count(DISTINCT ts::DATE) AS days, count(ts) AS clicks FROM product_clicks GROUP BY ALL)
SELECT corp_id,
       row_number() OVER (PARTITION BY corp_id ORDER BY days DESC, habits.clicks DESC, product_id)::INT AS place,
       product_id, days, habits.clicks
FROM habits ANTI JOIN subscriptions USING (corp_id, product_id) WHERE days >= 3 QUALIFY place <= 3"""


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top three products by the number of distinct customers who clicked them."""
    dataset = Dataset(spark, data_dir)
    return interest.category_top_products(
        dataset.requests(), dataset.table("product_catalog")
    )


CATEGORY_TOP_PRODUCTS_SQL = f"""WITH {EVENTS},
reach AS (SELECT product_id, count(DISTINCT corp_id) AS customers, count(*) AS clicks FROM product_clicks GROUP BY ALL),
listed AS (SELECT * REPLACE ({null_if_marker_sql("parent_id")} AS parent_id) FROM product_catalog)
SELECT parent_id,
       row_number() OVER (PARTITION BY parent_id ORDER BY customers DESC, reach.clicks DESC, product_id)::INT AS place,
       product_id, product_name, customers, reach.clicks
FROM reach LEFT JOIN listed USING (product_id) QUALIFY place <= 3"""


def product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's weight in customer similarity."""
    return products.product_weights(Dataset(spark, data_dir).interest())


PRODUCT_WEIGHTS_SQL = f"WITH {NEIGHBOURS} SELECT * FROM weights"


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs held by similar sets of customers, measured by Dice distance."""
    return products.similar_products(Dataset(spark, data_dir).interest())


SIMILAR_PRODUCTS_SQL = f"""WITH {NEIGHBOURS},
sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM held)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared,
       round(1 - 2 * count(*) / (a.holders + b.holders), 9) AS distance
FROM sized a JOIN sized b USING (corp_id) WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders HAVING shared >= 2 AND distance <= 0.5"""


def product_association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_holders: int = bundles.MIN_SUPPORT_COUNT,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine cross-selling association rules that predict one product in a frequent itemset from the others."""
    return bundles.association_rules(
        Dataset(spark, data_dir).interest(), min_holders, min_confidence
    )


PRODUCT_ASSOCIATION_RULES_SQL = f"""WITH RECURSIVE {NEIGHBOURS},
owned(corp_id, products) AS (
    SELECT corp_id, [product_id] FROM held QUALIFY count(*) OVER (PARTITION BY product_id) >= 10
    UNION ALL
    SELECT corp_id, list_append(products, product_id) FROM owned JOIN held USING (corp_id)
    WHERE product_id > products[-1] QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 10),
bundles AS (SELECT products, count(*) AS holders FROM owned GROUP BY ALL),
rules AS (
    SELECT [other FOR other IN products IF other <> product_id] AS if_held, product_id, holders
    FROM (SELECT *, unnest(products) AS product_id FROM bundles))
SELECT rules.*, rules.holders / given.holders AS confidence,
       confidence * (SELECT count(DISTINCT corp_id) FROM held) / single.holders AS lift
FROM rules JOIN bundles given ON given.products = if_held JOIN bundles single ON single.products = [product_id]
WHERE confidence >= 0.5"""


def product_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by a random walk over the bipartite customer-product interest graph."""
    return products.product_walk_rank(Dataset(spark, data_dir).interest())


def product_embeddings(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Learn an embedding for each held product from its holders and return it with the product's category."""
    dataset = Dataset(spark, data_dir)
    vectors = embeddings.product_embeddings(
        dataset.interest(),
        files.join(keep_in or create_scratch_folder(spark), "vectors"),
    )
    enriched = vectors.join(dataset.table("product_catalog"), "product_id", "left")
    return enriched.select("product_id", "parent_id", "holders", "embedding")

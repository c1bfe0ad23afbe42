"""Queries for customer interest scores, customer similarity and recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import inputs, refresh
from footfall.jobs import recommendations as jobs
from footfall.models import next_product
from footfall.operators import recommend
from footfall.operators.inactivity import customer_status
from footfall.operators.requests import product_click_events, search_events
from footfall.operators.search import group_search_counts
from footfall.plans.workspace import create_scratch_folder
from footfall.queries.definitions import (
    EARNED_POINTS,
    EVENTS,
    NEIGHBOURS,
    POINTS,
    STATUSES,
    SUBSCRIPTIONS,
    build_neighbours_sql,
)
from footfall.queries.period import CUTOFF
from footfall.sources import files
from footfall.sources.dataset import Dataset


def build_activity(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Write daily click counts and used subscriptions to the activity export that the scoring job reads."""
    dataset = Dataset(spark, data_dir)
    output_path = files.join(keep_in or create_scratch_folder(spark), "activity")
    return jobs.build_activity(
        spark,
        dataset.path("log_lines"),
        dataset.path("product_subscriptions"),
        output_path,
    )


BUILD_ACTIVITY_SQL = f"""WITH {EVENTS}, {SUBSCRIPTIONS}
SELECT corp_id, product_id, parent_id, count(*) AS clicks, ts::DATE AS click_date FROM clicks GROUP BY ALL
UNION ALL
SELECT *, NULL, NULL FROM subscriptions SEMI JOIN category_clicks USING (corp_id, parent_id)
WHERE product_id IS NOT NULL"""


def exported_activity(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Run `build_activity` and read its text export back the way the contribution job does."""
    output_dir = keep_in or create_scratch_folder(spark)
    build_activity(spark, data_dir, keep_in=output_dir)
    return inputs.activity(spark, files.join(output_dir, "activity"))


EXPORTED_ACTIVITY_SQL = BUILD_ACTIVITY_SQL


def interest_scores(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Sum interest points per customer and product, and write the totals as text."""
    output_path = files.join(keep_in or create_scratch_folder(spark), "scores")
    return jobs.interest_scores(
        spark, Dataset(spark, data_dir).path("interest_points"), output_path
    )


INTEREST_SCORES_SQL = f"WITH {POINTS} SELECT * FROM points"


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with their products, scores and total weight."""
    return recommend.customer_profiles(Dataset(spark, data_dir).interest())


CUSTOMER_PROFILES_SQL = f"""WITH {NEIGHBOURS}
SELECT corp_id, list(struct_pack(product_id, score) ORDER BY product_id) AS items, sum(weight) AS total_weight
FROM held JOIN weights USING (product_id) GROUP BY ALL"""


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ordered pairs of customers with similar product profiles."""
    return recommend.similar_customers(Dataset(spark, data_dir).interest())


SIMILAR_CUSTOMERS_SQL = f"WITH {NEIGHBOURS} SELECT * FROM neighbours"


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique pairs of similar customers, using an approximate search that may miss a few."""
    return recommend.approx_similar_customers(Dataset(spark, data_dir).interest())


def customer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into the connected components of the similarity graph."""
    return recommend.customer_communities(Dataset(spark, data_dir).interest())


def recommend_products(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """For each customer-neighbour pair, return the products that only the neighbour has and write them as text."""
    output_path = files.join(keep_in or create_scratch_folder(spark), "recommendations")
    return jobs.recommend_products(
        spark, Dataset(spark, data_dir).path("interest_points"), output_path
    )


RECOMMEND_PRODUCTS_SQL = f"""WITH {NEIGHBOURS}
SELECT corp_id, neighbor_id, distance, list(product_id ORDER BY product_id) AS products FROM suggestions GROUP BY ALL"""


def ranked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top ten recommended products, aggregated over all similar customers."""
    return recommend.ranked_recommendations(Dataset(spark, data_dir).interest())


RANKED_RECOMMENDATIONS_SQL = f"""WITH {NEIGHBOURS}
SELECT corp_id,
       row_number() OVER (PARTITION BY corp_id ORDER BY round(sum(1 - distance), 9) DESC, product_id)::INT AS place,
       product_id, count(*) AS supporters, sum(1 - distance) AS strength
FROM suggestions GROUP BY corp_id, product_id QUALIFY place <= 10"""


def recommend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer, recommend the top five community groups searched by similar customers."""
    dataset = Dataset(spark, data_dir)
    return recommend.recommend_groups(
        dataset.interest(), group_search_counts(search_events(dataset.requests()))
    )


RECOMMEND_GROUPS_SQL = f"""WITH {EVENTS}, {NEIGHBOURS},
nearby AS (
    SELECT n.corp_id, group_id, count(*) AS supporters, sum(g.searches)::BIGINT AS searches
    FROM neighbours n JOIN group_searches g ON g.corp_id = n.neighbor_id GROUP BY ALL)
SELECT corp_id,
       row_number() OVER (PARTITION BY corp_id ORDER BY supporters DESC, nearby.searches DESC, group_id)::INT AS place,
       group_id, supporters, nearby.searches
FROM nearby ANTI JOIN group_searches USING (corp_id, group_id) QUALIFY place <= 5"""


def winback_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each inactive customer, recommend the top three products of similar active customers."""
    dataset = Dataset(spark, data_dir)
    return recommend.winback_offers(
        dataset.interest(),
        customer_status(dataset.requests(), dataset.log().days_observed()),
    )


WINBACK_OFFERS_SQL = f"""WITH {STATUSES}, {NEIGHBOURS},
judged AS (SELECT corp_id, bool_or(status = 'active') AS is_active FROM statuses GROUP BY ALL)
SELECT corp_id, row_number() OVER (PARTITION BY corp_id ORDER BY count(*) DESC, product_id)::INT AS place,
       product_id, count(*) AS supporters
FROM suggestions
WHERE corp_id IN (SELECT corp_id FROM judged WHERE NOT is_active)
  AND neighbor_id IN (SELECT corp_id FROM judged WHERE is_active)
GROUP BY corp_id, product_id QUALIFY place <= 3"""


def recommendation_refresh(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Return the published recommendations' additions and withdrawals after merging new points from the log."""
    dataset = Dataset(spark, data_dir)
    input_paths = [
        dataset.path(name)
        for name in ("interest_points", "log_lines", "product_subscriptions")
    ]
    return refresh.recommendation_refresh(
        spark, *input_paths, keep_in or create_scratch_folder(spark)
    )


RECOMMENDATION_REFRESH_SQL = f"""WITH {EARNED_POINTS}, {POINTS},
merged AS (
    SELECT corp_id, product_id, sum(score) AS score FROM (FROM points UNION ALL BY NAME FROM earned) GROUP BY ALL),
earlier AS (WITH {build_neighbours_sql("points")} SELECT corp_id, product_id FROM suggestions),
later AS (WITH {build_neighbours_sql("merged")} SELECT corp_id, product_id FROM suggestions)
SELECT *, 'added' AS outcome FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'withdrawn' FROM (FROM earlier EXCEPT FROM later)"""


def recommendation_backtest(
    spark: SparkSession, data_dir: str, *, cut: datetime = CUTOFF
) -> DataFrame:
    """Evaluate recommendations from clicks before `cut` against later clicks, at three distance thresholds."""
    return recommend.recommendation_backtest(
        product_click_events(Dataset(spark, data_dir).requests()), cut
    )


RECOMMENDATION_BACKTEST_SQL = f"""WITH {EVENTS},
earlier AS (
    SELECT corp_id, product_id, 5 * count(*) AS score FROM product_clicks WHERE ts < TIMESTAMP '{CUTOFF}' GROUP BY ALL),
{build_neighbours_sql("earlier")},
taken_up AS (
    SELECT corp_id, product_id FROM product_clicks WHERE ts >= TIMESTAMP '{CUTOFF}'
    EXCEPT SELECT corp_id, product_id FROM earlier),
limits AS (SELECT unnest([0.3, 0.4, 0.5]) AS max_distance),
offered AS (SELECT DISTINCT max_distance, corp_id, product_id FROM limits JOIN suggestions ON distance <= max_distance),
counted AS (
    SELECT max_distance, count(offered.corp_id) AS recommended, (SELECT count(*) FROM taken_up) AS wanted,
           count(taken_up.corp_id) AS hits
    FROM limits LEFT JOIN offered USING (max_distance) LEFT JOIN taken_up USING (corp_id, product_id)
    GROUP BY max_distance)
SELECT *, hits / nullif(recommended, 0) AS hit_share, hits / nullif(wanted, 0) AS found_share FROM counted"""


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Recommend ten new products per customer using a model trained on the clicks before `cut`."""
    clicks = product_click_events(Dataset(spark, data_dir).requests())
    return next_product.learned_recommendations(
        clicks, cut, keep_in or create_scratch_folder(spark)
    )

"""Product recommendation pipeline: a standalone job for each stage, plus jobs that run the stages in sequence."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat, lit

from footfall.jobs import inputs
from footfall.operators import interest, recommend
from footfall.operators.interest import DIRECT_WEIGHT
from footfall.operators.recommend import MAX_CUSTOMER_DISTANCE
from footfall.plans.stages import StagedRun
from footfall.plans.workspace import materialize
from footfall.sources import files
from footfall.sources.delimited import write_table


def build_activity(
    spark: SparkSession,
    log: str,
    subscriptions: str,
    output: str,
    *,
    exclude_robots: bool = False,
) -> DataFrame:
    """Combine a log's daily click counts with subscriptions into an activity export."""
    files.require_absent(spark, output)
    clicks_df = materialize(
        interest.click_counts(inputs.requests(spark, log, exclude_robots), by_day=True)
    )
    activity_df = interest.build_activity(
        clicks_df, inputs.read_subscriptions(spark, subscriptions)
    )
    write_table(activity_df, output, null_text="NULL")
    return activity_df


def interest_contributions(
    spark: SparkSession,
    activity: str,
    output: str,
    *,
    direct_weight: int = DIRECT_WEIGHT,
) -> DataFrame:
    """Compute interest points from an activity export and write them as customer, product and score."""
    files.require_absent(spark, output)
    contributions_df = interest.interest_contributions(
        materialize(inputs.activity(spark, activity)), direct_weight
    )
    write_table(contributions_df.drop("origin"), output)
    return contributions_df


def interest_scores(spark: SparkSession, points: str, output: str) -> DataFrame:
    """Sum interest points into one score per customer and product."""
    scores_df = interest.interest_scores(inputs.interest(spark, points))
    write_table(scores_df, output)
    return scores_df


def recommend_products(
    spark: SparkSession,
    points: str,
    output: str,
    *,
    max_distance: float = MAX_CUSTOMER_DISTANCE,
) -> DataFrame:
    """For each customer and similar neighbour, list the products the neighbour has and the customer does not."""
    files.require_absent(spark, output)
    recommendations_df = materialize(
        recommend.recommend_products(inputs.interest(spark, points), max_distance)
    )
    _write_recommendations(recommendations_df, output)
    return recommendations_df


def activity_to_interest(spark: SparkSession, activity: str, output: str) -> DataFrame:
    """Run the `contributions` and `scores` stages on an activity export. Resumes an interrupted run."""
    run = StagedRun(spark, output, [activity])
    points_path = run.stage(
        "contributions", lambda path: interest_contributions(spark, activity, path)
    )
    scores_path = run.stage(
        "scores", lambda path: interest_scores(spark, points_path, path)
    )
    return inputs.interest(spark, scores_path)


def log_to_recommendations(
    spark: SparkSession,
    log: str,
    subscriptions: str,
    output: str,
    *,
    max_distance: float = MAX_CUSTOMER_DISTANCE,
    exclude_robots: bool = False,
) -> DataFrame:
    """Build `recommendations` from a log and subscriptions, saving each stage's output. Resumes an interrupted run."""
    subscriptions_df = inputs.read_subscriptions(spark, subscriptions)
    read_requests = partial(inputs.requests, spark, log)
    run = StagedRun(spark, output, [log, subscriptions], max_distance, exclude_robots)
    clicks_df = run.table(
        "click_counts",
        lambda: interest.click_counts(read_requests(exclude_robots), by_day=True),
    )
    activity_df = run.table(
        "activity", lambda: interest.build_activity(clicks_df, subscriptions_df)
    )
    contributions_df = run.table(
        "contributions", lambda: interest.interest_contributions(activity_df)
    )
    scores_df = run.table("scores", lambda: interest.interest_scores(contributions_df))
    recommendations_df = run.table(
        "neighbour_lists", lambda: recommend.recommend_products(scores_df, max_distance)
    )
    run.stage(
        "recommendations", lambda path: _write_recommendations(recommendations_df, path)
    )
    return recommendations_df


def _write_recommendations(recommendations_df: DataFrame, path: str) -> None:
    formatted_products = concat(lit("["), array_join("products", ", "), lit("]"))
    write_table(
        recommendations_df.select(
            "corp_id", "neighbor_id", formatted_products.alias("products")
        ),
        path,
    )

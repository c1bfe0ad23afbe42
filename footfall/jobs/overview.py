"""Build the customer lookup table used by sales and support."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import inputs
from footfall.operators import overview
from footfall.operators.inactivity import DEFAULT_RULE, ActivityRule
from footfall.sources import files


def customer_overview(
    spark: SparkSession,
    log: str,
    points: str,
    subscriptions: str,
    output: str,
    *,
    rule: ActivityRule = DEFAULT_RULE,
    day_folders: bool = False,
) -> DataFrame:
    """Write one record per customer as Parquet, with their activity, favourites, holdings and subscriptions."""
    files.require_absent(spark, output)
    access_log = inputs.log(spark, log)
    interest_df = inputs.interest(spark, points)
    subscriptions_df = inputs.read_subscriptions(spark, subscriptions)
    n_days = access_log.days_observed(day_folders)
    overview_df = overview.customer_overview(
        access_log.requests(), interest_df, subscriptions_df, n_days, rule
    )
    return files.write_parquet(overview_df, output)

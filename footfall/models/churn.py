"""Predict which customers will make no requests in the coming week."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, log1p, when

from footfall.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    seconds_between,
)
from footfall.models import classifier
from footfall.operators.requests import customer_requests
from footfall.plans.workspace import materialize
from footfall.sources import files

_SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR
# Half-lives in days. Counts cover the full history with exponential decay, which keeps them comparable
# at the training and scoring cutoffs even though the log has a fixed start date.
_SLOW_FADE, _FAST_FADE = 5, 2

FEATURES: classifier.Features = {
    "idleness": (0.0, 0.75),
    "log_hits": (5.0, 0.0),
    "log_days_used": (2.0, 0.0),
    "log_days_used_lately": (1.2, 0.0),
}


def inactivity_prediction(
    requests: DataFrame, cutoff: datetime, output: str
) -> DataFrame:
    """Return `(corp_id, risk, went_silent)` for every customer seen before `cutoff`.

    The model is trained on inactivity labels from the last week before the cutoff and features from earlier
    weeks, then scores customers as of the cutoff. The returned `went_silent` is the actual outcome and never
    leaks into the model. Writes `model`, `predictions` and a `report` comparing it with an idle-time baseline.
    """
    seconds_before_cutoff = seconds_between(col("ts"), timestamp_ntz_literal(cutoff))
    daily_activity = materialize(
        customer_requests(requests)
        .groupBy(
            "corp_id", ceil(seconds_before_cutoff / _SECONDS_PER_DAY).alias("days_ago")
        )
        .agg(
            count("*").alias("hits"),
            F.min(seconds_before_cutoff / _SECONDS_PER_DAY).alias("latest"),
        )
    )
    model_path = files.join(output, "model")
    classifier.train(
        _customer_features_as_of(daily_activity, DAYS_PER_WEEK),
        FEATURES,
        "went_silent",
        model_path,
        reg_param=0.01,
    )
    scored = classifier.predict(
        _customer_features_as_of(daily_activity, 0), FEATURES, model_path, "risk"
    )
    predictions = files.write_parquet(scored, files.join(output, "predictions"))
    report = classifier.auc_report(predictions, "went_silent", "risk", "idle_days")
    files.write_parquet(report, files.join(output, "report"))
    return predictions.select("corp_id", "risk", "went_silent")


def _customer_features_as_of(
    daily_activity: DataFrame, days_before_cutoff: int
) -> DataFrame:
    """Compute point-in-time features and labels for customers seen by `days_before_cutoff` days before the cutoff."""
    age_days = col("days_ago") - days_before_cutoff

    def log_decayed_sum(amount: Column | int, half_life: int) -> Column:
        return log1p(
            F.sum(when(age_days >= 1, amount * F.pow(0.5, age_days / half_life)))
        )

    customers = daily_activity.groupBy("corp_id").agg(
        F.min(when(age_days >= 1, col("latest") - days_before_cutoff)).alias(
            "idle_days"
        ),
        log_decayed_sum(col("hits"), _SLOW_FADE).alias("log_hits"),
        log_decayed_sum(1, _SLOW_FADE).alias("log_days_used"),
        log_decayed_sum(1, _FAST_FADE).alias("log_days_used_lately"),
        (count_if(age_days.between(1 - DAYS_PER_WEEK, 0)) == 0).alias("went_silent"),
    )
    # Saturate the feature: idle times of years come from misconfigured clocks and must not dominate the fit.
    idleness = col("idle_days") / (col("idle_days") + DAYS_PER_WEEK)
    return customers.filter(col("idle_days").isNotNull()).withColumn(
        "idleness", idleness
    )

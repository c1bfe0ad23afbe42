"""Forecast each app's hourly traffic a week ahead."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    make_dt_interval,
    map_from_entries,
    map_keys,
    median,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from footfall.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    seconds_between,
)
from footfall.operators.requests import filter_valid_timestamps
from footfall.sources import files

_HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY


def hourly_traffic_forecast(
    requests: DataFrame, cutoff: datetime, output: str, history_weeks: int = 3
) -> DataFrame:
    """Return `(app, hour_start, forecast, hits)` for the week starting at `cutoff`.

    Only apps with traffic in the history window are included. Each forecast is the app's median daily total
    for that weekday, which is robust to outliers, times the share of its traffic in that hour of day.
    `hits` is the actual traffic. Writes the `forecast` and a `report` comparing each app's mean absolute
    error with that of a historical-mean baseline.
    """
    offset = col("offset")
    min_offset = -history_weeks * _HOURS_PER_WEEK
    max_offset = _HOURS_PER_WEEK - 1
    counts = (
        filter_valid_timestamps(requests)
        .select(
            "app",
            floor(
                seconds_between(timestamp_ntz_literal(cutoff), col("ts"))
                / SECONDS_PER_HOUR
            ).alias("offset"),
        )
        .filter(offset.between(min_offset, max_offset))
        .groupBy("app", "offset")
        .count()
    )
    series = counts.groupBy("app").agg(
        map_from_entries(collect_list(struct(offset, "count"))).alias("counts")
    )
    hourly_hits = (
        series.filter(array_min(map_keys("counts")) < 0)
        .withColumn(
            "offset", explode(sequence(lit(min_offset).cast("long"), lit(max_offset)))
        )
        .select(
            "app",
            offset,
            coalesce(try_element_at("counts", offset), lit(0)).alias("hits"),
        )
    )
    past_hits = when(offset < 0, col("hits"))
    day = floor(offset / HOURS_PER_DAY)
    weekday_median = median("day_total").over(
        Window.partitionBy("app", pmod(day, DAYS_PER_WEEK))
    )
    hour_total = F.sum(past_hits).over(
        Window.partitionBy("app", pmod(offset, HOURS_PER_DAY))
    )
    fitted = hourly_hits.withColumn(
        "day_total", F.sum(past_hits).over(Window.partitionBy("app", day))
    ).select(
        "app",
        (
            timestamp_ntz_literal(cutoff) + make_dt_interval(hours=offset.cast("int"))
        ).alias("hour_start"),
        (
            weekday_median
            * hour_total
            / F.sum(past_hits).over(Window.partitionBy("app"))
        ).alias("forecast"),
        "hits",
        avg(past_hits).over(Window.partitionBy("app")).alias("flat_mean"),
    )
    forecast = files.write_parquet(
        fitted.filter(col("hour_start") >= timestamp_ntz_literal(cutoff)),
        files.join(output, "forecast"),
    )
    mae_cols = [
        avg(F.abs(col(name) - col("hits"))).alias(f"{name}_error")
        for name in ("forecast", "flat_mean")
    ]
    files.write_parquet(
        forecast.groupBy("app").agg(*mae_cols), files.join(output, "report")
    )
    return forecast.drop("flat_mean")

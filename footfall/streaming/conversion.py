"""A streaming view of search-to-click conversion by keyword."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    struct,
    when,
)

from footfall.functions.clock import EPOCH, day_of, epoch_seconds, timestamp_ntz_literal
from footfall.operators.requests import (
    click_and_keyword_events,
    filter_valid_timestamps,
)
from footfall.operators.search import ATTRIBUTION_WINDOW_SECONDS
from footfall.plans.joins import skew_aware_join
from footfall.sources.access_log import parse_requests
from footfall.sources.lasting import AppendTable, KeyedTable
from footfall.streaming.live_view import LiveView, collect_batch_days

_SLOT_KEYS = ["corp_id", "slot"]


class SearchConversion(LiveView):
    """Counts, per keyword, the searches followed by a product click from the same customer within `window_seconds`.

    Events are grouped into time buckets (`slot`) of that length. A search is assigned to its own bucket,
    and a click to both its own and the previous one, so each bucket can be attributed independently. A
    micro-batch recomputes only the affected buckets and adds the resulting deltas to the counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = ATTRIBUTION_WINDOW_SECONDS,
    ):
        super().__init__(spark, folder)
        self._follow_seconds = window_seconds
        count_schema = "keyword string, searches bigint, converted bigint"
        self._counts = KeyedTable(spark, self.path("counts"), count_schema, ["keyword"])
        event_schema = "corp_id string, slot bigint, day date, second bigint, keyword string, count bigint"
        self._events = AppendTable(
            spark, self.path("events"), event_schema, partition_by="day"
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        """Assign events to buckets, with `second` as the offset from the bucket start. Clicks have a null `keyword`."""
        event_seconds = epoch_seconds(col("ts"))
        bucket = col("slot")
        event_bucket = floor(event_seconds / self._follow_seconds)
        buckets = when(
            col("keyword").isNull(), array(event_bucket, event_bucket - 1)
        ).otherwise(array(event_bucket))
        bucket_start = timestamp_ntz_literal(EPOCH) + make_dt_interval(
            secs=bucket * self._follow_seconds
        )
        events_df = filter_valid_timestamps(
            click_and_keyword_events(parse_requests(lines_df))
        ).withColumn("slot", explode(buckets))
        offset = event_seconds - bucket * self._follow_seconds
        return events_df.select(
            *_SLOT_KEYS,
            day_of(bucket_start).alias("day"),
            offset.alias("second"),
            "keyword"
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return super().prepare(batch_df.groupBy(batch_df.columns).count())

    def update(self, batch_df: DataFrame, label: str) -> None:
        existing_df = skew_aware_join(
            self._events.read_partitions(collect_batch_days(batch_df)),
            batch_df.select(_SLOT_KEYS).distinct(),
            _SLOT_KEYS,
        )
        events_df = batch_df.withColumn("is_new", lit(True)).unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
        self._counts.add(self._differences(events_df), label)
        self._events.append(batch_df, label)

    def read(self) -> DataFrame:
        """Return `(keyword, searches, converted)` for each keyword."""
        return self._counts.read()

    def _differences(self, events_df: DataFrame) -> DataFrame:
        offset, is_new = col("second"), col("is_new")

        def get_boundary_clicks(click_filter: Column) -> Column:
            """Return the offsets of the last click in the bucket and the first after it; attribution needs no others."""
            in_bucket = offset < self._follow_seconds
            last_click = F.max(when(click_filter & in_bucket, offset))
            next_click = F.min(when(click_filter & ~in_bucket, offset))
            return struct(last_click.alias("last"), next_click.alias("next"))

        def is_converted(boundary_clicks: Column) -> Column:
            has_click = (boundary_clicks["last"] >= offset) | (
                boundary_clicks["next"] <= offset + self._follow_seconds
            )
            return coalesce(has_click, lit(False))

        clicks_by_bucket = events_df.filter(col("keyword").isNull()).groupBy(_SLOT_KEYS)
        boundary_clicks_df = clicks_by_bucket.agg(
            get_boundary_clicks(~is_new).alias("before"),
            get_boundary_clicks(lit(True)).alias("after"),
        )
        searches_df = skew_aware_join(
            events_df.filter(col("keyword").isNotNull()),
            boundary_clicks_df,
            _SLOT_KEYS,
            "left",
        )
        newly_converted = is_converted(col("after")) & (
            is_new | ~is_converted(col("before"))
        )
        return searches_df.groupBy("keyword").agg(
            F.sum(when(is_new, col("count")).otherwise(0)).alias("searches"),
            F.sum(when(newly_converted, col("count")).otherwise(0)).alias("converted"),
        )

"""Streaming views that track customer activity and inactivity.

Both are plain streaming aggregations. Each micro-batch emits only the state rows that its requests affect and
writes them to a persistent table without reading it, so the cost per batch does not grow with history.
"""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    size,
    when,
)

from footfall.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    day_of,
    timestamp_ntz_literal,
    seconds_between,
)
from footfall.operators.engagement import get_idle_periods_as_of
from footfall.operators.inactivity import (
    DEFAULT_RULE,
    ActivityRule,
    compute_status_from_daily,
)
from footfall.operators.requests import customer_requests
from footfall.sources import files
from footfall.sources.access_log import parse_requests
from footfall.sources.lasting import KeyedTable
from footfall.streaming.live_view import ROCKSDB_STATE_SETTINGS, LiveView

_CUSTOMER_KEYS = ["app", "corp_id"]
# The range of timestamps that a log line can contain.
_EARLIEST, _LATEST = datetime.min, datetime.max


class ActivityStatus(LiveView):
    """Tracks each customer's status under the inactivity rule.

    The state store holds hourly request counts per customer and day. The table stores daily aggregates and the
    status is derived on read, so a late request upserts only its day, and a new day rewrites no existing rows.
    """

    state_settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, rule: ActivityRule = DEFAULT_RULE
    ):
        super().__init__(spark, folder)
        self._rule = rule
        self._files = KeyedTable(
            spark, self.path("files"), "file_name string", ["file_name"]
        )
        day_schema = (
            "app string, corp_id string, day date, hits bigint, hours int, peak bigint"
        )
        self._days = KeyedTable(
            spark, self.path("statuses"), day_schema, [*_CUSTOMER_KEYS, "day"]
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        """Aggregate daily activity for the days that a batch changed, plus one `file_name` row per file."""
        time_cols = day_of(col("ts")).alias("day"), F.hour("ts").alias("hour")
        requests_df = customer_requests(parse_requests(lines_df)).select(
            *_CUSTOMER_KEYS, *time_cols
        )
        combined_df = requests_df.unionByName(
            lines_df.select("file_name"), allowMissingColumns=True
        )
        hourly_counts = array(
            *(count_if(col("hour") == hour) for hour in range(HOURS_PER_DAY))
        )
        return combined_df.groupBy("file_name", *_CUSTOMER_KEYS, "day").agg(
            count("*").alias("hits"),
            size(array_remove(hourly_counts, 0)).alias("hours"),
            array_max(hourly_counts).alias("peak"),
        )

    def update(self, batch_df: DataFrame, label: str) -> None:
        is_file_row = col("file_name").isNotNull()
        self._days.upsert(batch_df.filter(~is_file_row), label)
        self._files.upsert(batch_df.filter(is_file_row), label)

    def read(self) -> DataFrame:
        """Return `(app, corp_id, hits, active_days, status)` for each customer."""
        return compute_status_from_daily(
            self._days.read(), self._files.read().count(), self._rule
        )


class IdleAlerts(LiveView):
    """Emits one alert per idle period longer than `idle_hours`, up to `as_of` or the current time in `log_zone`.

    The time range is recursively bisected into buckets (`slot`) of `idle_hours`. For each customer and split
    point (`cut`), the state store holds the last request in the earlier half and the first in the later half.
    When both exist they are consecutive, so every long gap is detected at exactly one split point. Each request
    updates about twenty split points, regardless of the length of the customer's history.

    The table has one row per alert, keyed by split point, so a late request shortens or retracts an alert in
    place, or splits it by completing the pair at another split point. A sentinel split point beyond the time
    range tracks the ongoing idle period. It appears on read once it exceeds the threshold, so batches never
    need to scan for timeouts.
    """

    state_settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: datetime | None = None,
        idle_hours: int = 72,
        log_zone: str = "UTC",
    ):
        if idle_hours < 1:
            raise ValueError(f"idle_hours must be at least 1, not {idle_hours}")
        super().__init__(spark, folder)
        self._as_of = as_of
        self._idle_hours = idle_hours
        self._zone = ZoneInfo(log_zone)
        self._halvings = (
            (_LATEST - _EARLIEST) // timedelta(hours=idle_hours)
        ).bit_length()
        schema = "app string, corp_id string, cut bigint, last_seen timestamp_ntz, resumed_at timestamp_ntz"
        self._alerts = KeyedTable(
            spark, self.path(f"alerts/{idle_hours}h"), schema, [*_CUSTOMER_KEYS, "cut"]
        )
        if set(files.list_folder(spark, self.path("alerts"))) - {f"{idle_hours}h"}:
            raise FileExistsError(
                f"output folder holds alerts for other idle_hours: {folder}"
            )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        """Aggregate requests by customer and split point, identifying each split point by the bucket after it."""
        ts = col("ts")
        bucket_index = floor(
            seconds_between(timestamp_ntz_literal(_EARLIEST), ts)
            / (self._idle_hours * SECONDS_PER_HOUR)
        )
        requests_df = customer_requests(parse_requests(lines_df)).select(
            *_CUSTOMER_KEYS, ts, bucket_index.alias("slot")
        )
        exploded_df = requests_df.withColumn(
            "half", explode(lit([1 << level for level in range(self._halvings + 1)]))
        )
        by_split_point = exploded_df.groupBy(
            *_CUSTOMER_KEYS, expr("(slot & -half) | half").alias("cut")
        )
        in_earlier_half = expr("(slot & half) = 0")
        last_seen = F.max(when(in_earlier_half, ts))
        resumed_at = F.min(when(~in_earlier_half, ts))
        return by_split_point.agg(
            last_seen.alias("last_seen"), resumed_at.alias("resumed_at")
        )

    def update(self, batch_df: DataFrame, label: str) -> None:
        gap_seconds = seconds_between(col("last_seen"), col("resumed_at"))
        gaps_df = batch_df.filter(
            gap_seconds.isNotNull() | (col("cut") == 1 << self._halvings)
        )
        is_short_gap = (gap_seconds <= self._idle_hours * SECONDS_PER_HOUR).eqNullSafe(
            True
        )
        self._alerts.apply(gaps_df.withColumn("removed", is_short_gap), label)

    def read(self) -> DataFrame:
        """Return `(app, corp_id, last_seen, resumed_at)` for each alert. `resumed_at` is null for open alerts."""
        now = self._as_of or datetime.now(self._zone).replace(tzinfo=None)
        return get_idle_periods_as_of(
            self._alerts.read().drop("cut"), now, self._idle_hours
        )

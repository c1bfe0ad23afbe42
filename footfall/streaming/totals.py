"""Streaming aggregations that maintain running totals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from footfall.functions.clock import timestamp_ntz_literal
from footfall.operators.interest import DIRECT_WEIGHT, click_counts
from footfall.operators.requests import search_events
from footfall.operators.search import aggregate_prefix_scores
from footfall.operators.traffic import hourly_hits
from footfall.plans.joins import skew_aware_join
from footfall.sources.access_log import parse_requests
from footfall.sources.lasting import KeyedTable
from footfall.streaming.live_view import ROCKSDB_STATE_SETTINGS, LiveView


class _WriteThroughAggregation(LiveView):
    """A streaming aggregation that upserts changed rows directly into one table, without materializing them first."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        key: Sequence[str],
    ):
        super().__init__(spark, folder)
        self._totals = KeyedTable(spark, self.path(name), schema, key)

    def prepare(self, batch: DataFrame) -> DataFrame:
        return batch

    def update(self, batch: DataFrame, label: str) -> None:
        if label in self._totals.labels():
            # This replayed batch is already committed, but it must still run to update Spark's state store.
            batch.write.format("noop").mode("append").save()
        else:
            self._totals.upsert(batch, label)

    def read(self) -> DataFrame:
        return self._totals.read()


class HourlyHits(_WriteThroughAggregation):
    """`(app, hour_start, hits, anonymous_hits)` per app and clock hour; late requests update their event-time hour."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "app string, hour_start timestamp_ntz, hits bigint, anonymous_hits bigint"
        )
        super().__init__(spark, folder, "hours", schema, ["app", "hour_start"])

    def transform(self, lines: DataFrame) -> DataFrame:
        return hourly_hits(parse_requests(lines))


class PrefixScores(_WriteThroughAggregation):
    """`(prefix, score, searches)` for type-ahead, with each search weighted by its age at the fixed time `as_of`."""

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime):
        super().__init__(
            spark,
            folder,
            "scores",
            "prefix string, score double, searches bigint",
            ["prefix"],
        )
        self._as_of = as_of

    def transform(self, lines: DataFrame) -> DataFrame:
        return aggregate_prefix_scores(
            search_events(parse_requests(lines)), timestamp_ntz_literal(self._as_of)
        )


class InterestScores(LiveView):
    """Interest scores from product clicks and from category clicks joined to a static subscriptions table.

    Spark's state store holds click counts per customer and product or category. The table stores one score
    term for each count, so a batch upserts only the terms it changed and never reads existing values.
    """

    state_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, subscriptions: DataFrame):
        super().__init__(spark, folder)
        self._subscriptions = subscriptions.filter(col("product_id").isNotNull())
        schema = "corp_id string, product_id string, parent_id string, points bigint"
        self._terms = KeyedTable(
            spark, self.path("terms"), schema, ["corp_id", "product_id", "parent_id"]
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return click_counts(parse_requests(lines))

    def update(self, batch: DataFrame, label: str) -> None:
        """Upsert the changed score terms. Direct clicks use an empty `parent_id`, which is never a real category ID."""
        is_product_click = col("product_id").isNotNull()
        direct_df = batch.filter(is_product_click).select(
            "corp_id", "product_id", lit(""), col("clicks") * DIRECT_WEIGHT
        )
        subscribed_df = skew_aware_join(
            self._subscriptions,
            batch.filter(~is_product_click).drop("product_id"),
            ["corp_id", "parent_id"],
        )
        inherited_df = subscribed_df.select(
            "corp_id", "product_id", "parent_id", col("clicks").alias("points")
        ).distinct()
        self._terms.upsert(inherited_df.union(direct_df), label)

    def read(self) -> DataFrame:
        """Return the current scores as `(corp_id, product_id, direct, inherited, score)`."""
        direct_score = F.sum(when(col("parent_id") == "", col("points")).otherwise(0))
        total_score = F.sum("points")
        grouped_terms = self._terms.read().groupBy("corp_id", "product_id")
        return grouped_terms.agg(
            direct_score.alias("direct"),
            (total_score - direct_score).alias("inherited"),
            total_score.alias("score"),
        )

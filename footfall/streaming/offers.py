"""A streaming view that recommends products in response to customer clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from footfall.functions.distance import DISTANCE_DECIMALS
from footfall.operators.interest import (
    INTEREST_SCHEMA,
    compute_interest_points,
    interest_scores,
)
from footfall.operators.recommend import suggested_products
from footfall.operators.requests import click_events
from footfall.plans.joins import skew_aware_join
from footfall.plans.ranking import top_k
from footfall.plans.workspace import materialize
from footfall.sources.access_log import parse_requests
from footfall.sources.lasting import AppendTable, KeyedTable
from footfall.streaming.live_view import LiveView

_CUSTOMER_PRODUCT_KEYS = ["corp_id", "product_id"]


class LiveOffers(LiveView):
    """Offers each customer who clicks in a batch their top `k` eligible recommendations.

    Interest scores are initialized from `opening` and accumulate with each batch. Nearest-neighbour search
    is far more expensive, so weights, neighbours and the resulting `suggestions` are recomputed only every
    `refresh_every` batches. A product is eligible if the customer has no positive score for it and has
    never been offered it.

    The full score table and offer history are read only during a refresh. Between refreshes, each batch
    records its score deltas and removes candidates that were offered or now have a positive score.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        opening: DataFrame,
        subscriptions: DataFrame,
        k: int = 3,
        refresh_every: int = 10,
    ):
        super().__init__(spark, folder)
        self._opening = opening
        self._subscriptions = subscriptions
        self._k = k
        self._refresh_every = refresh_every
        suggestion_schema = (
            "corp_id string, product_id string, supporters bigint, strength double"
        )
        self._scores = KeyedTable(
            spark, self.path("scores"), INTEREST_SCHEMA, _CUSTOMER_PRODUCT_KEYS
        )
        self._earned = AppendTable(spark, self.path("earned"), INTEREST_SCHEMA)
        self._open = KeyedTable(
            spark,
            self.path("suggestions"),
            f"{suggestion_schema}, score bigint",
            _CUSTOMER_PRODUCT_KEYS,
        )
        offer_schema = (
            f"batch int, place int, {suggestion_schema}, last_click timestamp_ntz"
        )
        self._offers = AppendTable(spark, self.path("offers"), offer_schema)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        grouped_clicks = click_events(parse_requests(batch_df)).groupBy(
            *_CUSTOMER_PRODUCT_KEYS, "parent_id"
        )
        return super().prepare(
            grouped_clicks.agg(count("*").alias("clicks"), F.max("ts").alias("ts"))
        )

    def update(self, batch_df: DataFrame, label: str) -> None:
        customers_df = batch_df.groupBy("corp_id").agg(F.max("ts").alias("last_click"))
        subscriptions_df = skew_aware_join(
            self._subscriptions, customers_df, ["corp_id"], "left_semi"
        )
        self._earned.append(compute_interest_points(batch_df, subscriptions_df), label)
        batch_index = self._earned.labels().index(label)
        deltas_df = self._earned.changes(label).withColumnRenamed("score", "gain")
        if batch_index % self._refresh_every == 0:
            # The refresh includes this batch's score deltas, so they must not be applied again.
            self._refresh(label)
            deltas_df = deltas_df.limit(0)

        candidates_df = materialize(
            self._open.read(within=customers_df.select("corp_id")).join(
                deltas_df, _CUSTOMER_PRODUCT_KEYS, "left"
            )
        )
        candidates_df = candidates_df.withColumn(
            "score", col("score") + coalesce("gain", lit(0))
        )
        order_by = [F.round("strength", DISTANCE_DECIMALS).desc(), "product_id"]
        top_k_df = top_k(
            candidates_df.filter(col("score") <= 0), ["corp_id"], order_by, self._k
        )
        self._offers.append(
            top_k_df.join(customers_df, "corp_id").withColumn(
                "batch", lit(batch_index)
            ),
            label,
        )

        offered_df = self._offers.changes(label).select(
            *_CUSTOMER_PRODUCT_KEYS, lit(True).alias("removed")
        )
        rescored_df = candidates_df.filter(col("gain").isNotNull()).join(
            offered_df, _CUSTOMER_PRODUCT_KEYS, "left_anti"
        )
        rescored_df = rescored_df.withColumn("removed", col("score") > 0)
        self._open.apply(
            rescored_df.unionByName(offered_df, allowMissingColumns=True), label
        )

    def read(self) -> DataFrame:
        """Return all offers, each with the `batch` that produced it and the customer's `last_click` in that batch."""
        return self._offers.read()

    def _refresh(self, label: str) -> None:
        """Merge the pending deltas into the scores and recompute the recommendation candidates."""
        if f"refresh_{label}" in self._open.labels():
            return
        delta_labels = self._earned.labels()
        score_labels = self._scores.labels()
        scores_df = (
            self._scores.read()
            if score_labels
            else self._opening.select(*_CUSTOMER_PRODUCT_KEYS, "score")
        )
        pending_labels = (
            delta_labels[delta_labels.index(score_labels[-1]) + 1 :]
            if score_labels
            else delta_labels
        )
        self._scores.replace(
            interest_scores(
                scores_df.unionByName(self._earned.changes(*pending_labels))
            ),
            label,
        )

        scores_df = self._scores.read()
        candidates_df = suggested_products(scores_df).join(
            self._offers.read(), _CUSTOMER_PRODUCT_KEYS, "left_anti"
        )
        # Products with a positive score count as already held and are never recommended, so only negative scores matter.
        negative_scores_df = scores_df.filter(col("score") < 0)
        self._open.replace(
            candidates_df.join(
                negative_scores_df, _CUSTOMER_PRODUCT_KEYS, "left"
            ).fillna({"score": 0}),
            f"refresh_{label}",
        )

"""Fuzzy matching and entity resolution queries over the company name register."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.models import name_matcher
from footfall.operators import names
from footfall.operators.names import MAX_NAME_DISTANCE
from footfall.plans.workspace import create_scratch_folder
from footfall.queries.period import CUTOFF
from footfall.sources.dataset import Dataset

_REGISTER_COLUMNS = ("name_id", "company_name")

_TOKENS = """
tokens AS (
    FROM (SELECT name_id, unnest(string_split(company_name, ' ')) AS token FROM company_names) WHERE token <> ''),
weights AS (SELECT token, count(*) AS freq, 1 / (ln(count(*)) + 1) AS weight FROM tokens GROUP BY ALL),
words AS (
    SELECT DISTINCT name_id, token, weight, count(*) OVER (PARTITION BY name_id) AS size,
           sum(weight) OVER (PARTITION BY name_id) AS total
    FROM tokens JOIN weights USING (token)),
pairs AS (
    SELECT a.name_id AS id_a, b.name_id AS id_b, count(*) AS shared, min(a.size + b.size) AS sizes,
           sum(a.weight) AS shared_weight, min(a.total + b.total) AS totals
    FROM words a JOIN words b USING (token) WHERE a.name_id < b.name_id GROUP BY ALL)"""


def token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matching weight of each token in the register."""
    return names.token_weights(_read_register(spark, data_dir), "company_name")


TOKEN_WEIGHTS_SQL = f"WITH {_TOKENS} SELECT * FROM weights"


def token_overlap_join(
    spark: SparkSession, data_dir: str, *, min_overlap: int = 3
) -> DataFrame:
    """Return name pairs that share at least `min_overlap` tokens, with the shared tokens."""
    return names.token_overlap_join(
        _read_register(spark, data_dir), *_REGISTER_COLUMNS, min_overlap
    )


TOKEN_OVERLAP_JOIN_SQL = f"""WITH {_TOKENS}
SELECT a.name_id AS id_a, b.name_id AS id_b, list_sort(list(token)) AS shared_tokens, count(*)::INT AS overlap
FROM words a JOIN words b USING (token) WHERE a.name_id < b.name_id GROUP BY ALL HAVING count(*) >= 3"""


def jaccard_join(
    spark: SparkSession, data_dir: str, *, max_distance: float = MAX_NAME_DISTANCE
) -> DataFrame:
    """Return name pairs whose token Jaccard distance is at most `max_distance`."""
    return names.jaccard_join(
        _read_register(spark, data_dir), *_REGISTER_COLUMNS, max_distance
    )


JACCARD_JOIN_SQL = f"""WITH {_TOKENS}
SELECT id_a, id_b, round(1 - shared / (sizes - shared), 9) AS distance FROM pairs WHERE distance <= 0.5"""


def dice_join(
    spark: SparkSession, data_dir: str, *, max_distance: float = MAX_NAME_DISTANCE
) -> DataFrame:
    """Return name pairs whose token Dice distance is at most `max_distance`."""
    return names.dice_join(
        _read_register(spark, data_dir), *_REGISTER_COLUMNS, max_distance
    )


DICE_JOIN_SQL = f"""WITH {_TOKENS}
SELECT id_a, id_b, round(1 - 2 * shared / sizes, 9) AS distance FROM pairs WHERE distance <= 0.5"""


def weighted_dice_join(
    spark: SparkSession, data_dir: str, *, max_distance: float = MAX_NAME_DISTANCE
) -> DataFrame:
    """Return similar name pairs by weighted Dice distance, where rare tokens outweigh towns and legal forms."""
    return names.weighted_dice_join(
        _read_register(spark, data_dir), *_REGISTER_COLUMNS, max_distance
    )


WEIGHTED_DICE_JOIN_SQL = f"""WITH {_TOKENS}
SELECT id_a, id_b, abs(round(1 - 2 * shared_weight / totals, 9)) AS distance FROM pairs WHERE distance <= 0.5"""


def name_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard, Dice and weighted Dice distances for every manually reviewed pair, with no threshold."""
    pairs = (
        Dataset(spark, data_dir)
        .table("name_reviews")
        .select("review_id", "name_id_a", "name_id_b")
    )
    return names.name_pair_distances(pairs, _read_register(spark, data_dir))


NAME_PAIR_DISTANCES_SQL = f"""WITH {_TOKENS},
measured AS (
    SELECT review_id, count(*) AS shared, min(a.size + b.size) AS sizes, sum(a.weight) / min(a.total + b.total) AS part
    FROM name_reviews JOIN words a ON a.name_id = name_id_a JOIN words b ON b.name_id = name_id_b AND b.token = a.token
    GROUP BY ALL)
SELECT review_id, name_id_a, name_id_b, coalesce(shared, 0)::INT AS overlap,
       coalesce(round(1 - shared / (sizes - shared), 9), 1) AS jaccard,
       coalesce(round(1 - 2 * shared / sizes, 9), 1) AS dice, coalesce(abs(round(1 - 2 * part, 9)), 1) AS weighted_dice
FROM name_reviews LEFT JOIN measured USING (review_id)"""


def lead_best_match(
    spark: SparkSession, data_dir: str, *, max_distance: float = MAX_NAME_DISTANCE
) -> DataFrame:
    """Find the closest register entry for each lead name entered in a sign-up form."""
    return names.lead_best_match(
        Dataset(spark, data_dir).table("lead_names"),
        _read_register(spark, data_dir),
        max_distance,
    )


LEAD_BEST_MATCH_SQL = f"""WITH {_TOKENS},
lead_words AS (
    SELECT DISTINCT lead_id, token, sum(coalesce(weight, 1)) OVER (PARTITION BY lead_id) AS total
    FROM (SELECT lead_id, unnest(string_split(lead_name, ' ')) AS token FROM lead_names) LEFT JOIN weights USING (token)
    WHERE token <> ''),
near AS (
    SELECT lead_id, name_id, abs(round(1 - 2 * sum(weight) / min(l.total + w.total), 9)) AS distance
    FROM lead_words l JOIN words w USING (token) GROUP BY ALL HAVING distance <= 0.5)
SELECT lead_id, first(name_id ORDER BY distance, name_id) AS name_id, min(distance) AS distance,
       count(name_id) AS matches
FROM lead_names LEFT JOIN near USING (lead_id) GROUP BY ALL"""


def approx_name_matches(
    spark: SparkSession, data_dir: str, *, max_distance: float = MAX_NAME_DISTANCE
) -> DataFrame:
    """Find similar name pairs with an approximate Jaccard join, which may miss a few matches."""
    return names.approx_name_matches(
        _read_register(spark, data_dir), *_REGISTER_COLUMNS, max_distance
    )


def name_clusters(
    spark: SparkSession, data_dir: str, *, max_distance: float = MAX_NAME_DISTANCE
) -> DataFrame:
    """Cluster register entries into companies, each with a canonical name."""
    return names.name_clusters(_read_register(spark, data_dir), max_distance)


def learned_name_matcher(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Predict the probability that each pair reviewed on or after `cut` refers to the same company."""
    reviews = Dataset(spark, data_dir).table("name_reviews")
    output_dir = keep_in or create_scratch_folder(spark)
    return name_matcher.learned_name_matcher(
        reviews, _read_register(spark, data_dir), cut.date(), output_dir
    )


def _read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("company_names")

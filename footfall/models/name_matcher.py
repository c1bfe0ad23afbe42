"""Predict whether two register entries refer to the same company, using manually reviewed pairs as labels."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_intersect,
    array_max,
    coalesce,
    col,
    collect_list,
    exists,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    regexp_replace,
    struct,
    try_divide,
    upper,
    when,
)

from footfall.functions.distance import dice_distance
from footfall.models import classifier
from footfall.operators.names import build_weighted_name_items, token_weights
from footfall.operators.set_index import with_suffix
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize
from footfall.sources import files

# Two tokens are a fuzzy match if their edit distance is below this fraction of the longer token's length.
_MAX_EDIT_RATIO = 0.3

FEATURES: classifier.Features = {
    "weighted_similarity": (0.0, 1.0),
    "lesser_cover": (0.0, 1.0),
    "greater_cover": (0.0, 1.0),
    "rarest_matched": (0.0, 1.0),
    "rarest_unmatched": (1.0, 0.0),
}


def learned_name_matcher(
    reviews: DataFrame, register: DataFrame, cutoff: date, output: str
) -> DataFrame:
    """Train on reviews before `cutoff` and return `(review_id, probability, same_firm)` for those on or after it.

    The probability is based only on the two names, and is 0 if either is missing or has no tokens.
    Writes `model`, `predictions` and a `report` comparing the model with a weighted Dice distance baseline.
    """
    pairs = materialize(add_pair_features(reviews, register))
    is_before_cutoff = col("reviewed_on") < lit(cutoff)
    model_path = files.join(output, "model")
    examples = pairs.filter(
        is_before_cutoff & col("same_firm").isNotNull() & col("comparable")
    )
    classifier.train(examples, FEATURES, "same_firm", model_path, reg_param=0.003)
    scored = classifier.predict(
        pairs.filter(~is_before_cutoff), FEATURES, model_path, "probability"
    )
    scored = scored.withColumn(
        "probability", when(col("comparable"), col("probability")).otherwise(0.0)
    )
    predictions = files.write_parquet(scored, files.join(output, "predictions"))
    report = classifier.auc_report(
        predictions, "same_firm", "probability", "weighted_similarity"
    )
    files.write_parquet(report, files.join(output, "report"))
    return predictions.select("review_id", "probability", "same_firm")


def add_pair_features(pairs: DataFrame, register: DataFrame) -> DataFrame:
    """Add `FEATURES` to each `(name_id_a, name_id_b)` pair, plus a `comparable` flag set when both names have tokens.

    `weighted_similarity` uses exact token matching. The other features tolerate differences in case, accents
    and punctuation, and minor typos. They measure the matched fraction of each name's weight, and the weights
    of the rarest matched and rarest unmatched tokens, each taken as the minimum over the two names.
    """
    normalized = register.withColumn(
        "company_name", _normalize_name(col("company_name"))
    )
    name_tokens = _collect_weighted_tokens(register, "exact").join(
        _collect_weighted_tokens(normalized, "loose"), "name_id", "left"
    )
    joined = skew_aware_join(
        pairs, with_suffix(name_tokens, "a"), ["name_id_a"], "left"
    )
    joined = skew_aware_join(
        joined, with_suffix(name_tokens, "b"), ["name_id_b"], "left"
    )
    matched = joined.withColumns(
        {
            "matched_a": _filter_matching_tokens("loose_a", "loose_b"),
            "matched_b": _filter_matching_tokens("loose_b", "loose_a"),
        }
    )

    shared_weight = _sum_token_weights(array_intersect("exact_a", "exact_b"))
    coverage_ratios = [
        try_divide(
            _sum_token_weights(col(f"matched_{side}")),
            _sum_token_weights(col(f"loose_{side}")),
        )
        for side in "ab"
    ]
    max_unmatched_weights = [
        _max_token_weight(array_except(f"loose_{side}", f"matched_{side}"))
        for side in "ab"
    ]
    features = {
        "weighted_similarity": 1
        - dice_distance(shared_weight, col("exact_total_a"), col("exact_total_b")),
        "lesser_cover": least(*coverage_ratios),
        "greater_cover": greatest(*coverage_ratios),
        "rarest_matched": least(
            _max_token_weight(col("matched_a")), _max_token_weight(col("matched_b"))
        ),
        "rarest_unmatched": least(*max_unmatched_weights),
    }
    return matched.select(
        *pairs.columns,
        (col("exact_a").isNotNull() & col("exact_b").isNotNull()).alias("comparable"),
        *[coalesce(value, lit(0.0)).alias(name) for name, value in features.items()],
    )


def _normalize_name(name: Column) -> Column:
    return regexp_replace(
        regexp_replace(upper(name), r"\p{M}", ""), r"[^\p{L}\p{N}]+", " "
    )


def _collect_weighted_tokens(register: DataFrame, output_col: str) -> DataFrame:
    items = build_weighted_name_items(
        register, "name_id", "company_name", token_weights(register, "company_name")
    )
    return items.groupBy(col("id").alias("name_id")).agg(
        collect_list(struct("item", "weight")).alias(output_col),
        F.sum(col("weight") * col("repeats")).alias(f"{output_col}_total"),
    )


def _filter_matching_tokens(tokens_col: str, other_col: str) -> Column:
    def is_fuzzy_match(a: Column, b: Column) -> Column:
        return levenshtein(a, b) < _MAX_EDIT_RATIO * greatest(length(a), length(b))

    return F.filter(
        tokens_col,
        lambda token: exists(
            other_col, lambda other: is_fuzzy_match(token["item"], other["item"])
        ),
    )


def _sum_token_weights(tokens: Column) -> Column:
    return aggregate(tokens, lit(0.0), lambda acc, token: acc + token["weight"])


def _max_token_weight(tokens: Column) -> Column:
    return coalesce(array_max(tokens["weight"]), lit(0.0))

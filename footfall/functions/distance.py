"""Weighted set distances, computed from the intersection weight and each set's total weight."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log

# Round distances so that floating-point summation order cannot push a pair across a threshold.
DISTANCE_DECIMALS = 9


def rarity_weight(freq: Column) -> Column:
    """Compute an inverse log-frequency weight: 1 for a single occurrence, decreasing slowly with frequency."""
    return 1 / (log(freq) + 1)


def jaccard_distance(shared: Column, total_a: Column, total_b: Column) -> Column:
    """Compute the Jaccard distance: 1 - intersection weight / union weight."""
    return F.round(1 - shared / (total_a + total_b - shared), DISTANCE_DECIMALS)


def dice_distance(shared: Column, total_a: Column, total_b: Column) -> Column:
    """Compute the Dice distance: 1 - intersection weight / mean weight of the two sets."""
    return F.round(1 - 2 * shared / (total_a + total_b), DISTANCE_DECIMALS)

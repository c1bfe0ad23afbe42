"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once, even if several downstream filters and projections use it.

    Predicate pushdown inlines a projected expression into every pushed filter. Spark does not push
    filters through a generator, so the value is produced by exploding a single-element array.
    """
    return explode(array(expr))

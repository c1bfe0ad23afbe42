"""Sort order for published per-customer reports: by each id's byte length, then by its bytes.

This matches numeric order for ids without leading zeros, so `9` sorts before `11`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, octet_length

from footfall.plans.ranking import number_rows


def click_target_sort_key() -> Column:
    """Return the click report's secondary sort key: the product and category ids, tab-separated as in the output."""
    return concat_ws(
        "\t", coalesce("product_id", lit("")), coalesce("parent_id", lit(""))
    )


def sort_report(report: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Sort a report globally. Reading the output files in name order preserves the sort order."""
    return report.orderBy(*_length_first_sort_keys(id_cols))


def add_report_row_numbers(report: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Prepend a `seq` column with the 1-based row number in report order."""
    return number_rows(report, [], _length_first_sort_keys(id_cols)).select(
        "seq", *report.columns
    )


def _length_first_sort_keys(id_cols: tuple[Column | str, ...]) -> list[Column | str]:
    return [
        sort_key for id_col in id_cols for sort_key in (octet_length(id_col), id_col)
    ]

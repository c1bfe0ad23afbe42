"""String expressions for ids, paths, keywords and names.

Patterns are anchored with `\\A` and `\\z`, because Java's `$` also matches before a trailing line
terminator.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    length,
    lit,
    replace,
    split,
    substring,
    when,
)


def null_if_marker(text: Column) -> Column:
    """Convert null markers (an empty string or case-insensitive `null`) to SQL null."""
    # The range check short-circuits the more expensive regex match for nearly all ids.
    is_null_marker = (text == "") | (
        text.between("NULL", "null") & text.rlike(r"\A(?i:null)\z")
    )
    return when(~is_null_marker, text)


def is_digits(text: Column) -> Column:
    """Check whether the string consists of one or more ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def matches_any(text: Column, patterns: Sequence[str]) -> Column:
    """Check whether the entire string matches at least one of the regular expressions."""
    matched = lit(False)
    for pattern in patterns:
        matched |= text.rlike(rf"(?s)\A(?:{pattern})\z")
    return matched


def remove_quotes(text: Column) -> Column:
    """Remove all double quotes from the string."""
    return replace(text, lit('"'), lit(""))


def tokenize(text: Column) -> Column:
    """Split on spaces (U+0020 only) and drop empty tokens, preserving duplicates and case."""
    return array_remove(split(text, " "), "")


def prefixes(text: Column, max_len: int) -> Column:
    """Return the distinct prefixes that are 1 to `max_len` code points long."""
    return F.slice(
        array(*[substring(text, 1, n) for n in range(1, max_len + 1)]), 1, length(text)
    )

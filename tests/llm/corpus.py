"""Helpers for building small test corpora. All texts in this directory are synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that collide with the operators' internal columns or need special handling to reference.
CONFLICTING_COLUMNS = (
    "block",
    "row",
    "row_key",
    "copy",
    "first",
    "text_key",
    "set_id",
    "_0",
    "_key_hash",
    "a.b",
    "Score",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One",
    "one two\tthree\nfour",
    "ONE  two three four ",
    "É é É é É é",
    "é é é é é é",
    "no break   wide　 spaces\x85 here \x1c too \x00",
    "汉字 没有 空格 🙂 👩‍👩‍👧 é 1234 5.6",
    "it's they'll 've I'M <|endoftext|> a,b.c ,. x  \n\n y\n",
    "x" * 100 + "a",
    "x" * 100 + "b",
    "la " * 50,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate `num_words` random words separated by spaces."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with random word substitutions, deletions and insertions."""
    rng, words = Random(seed), text.split()
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"edit{seed}x{edit_index}"
        ] * rng.randrange(2)
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from `rows`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(3)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows and append `CONFLICTING_COLUMNS`."""
    return with_clashing_columns(create_df(spark, rows, "doc_id long, text string"))


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def label_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the connected component label of each node."""
    labels = list(range(num_nodes))
    for a, b in edges:
        if (old_label := labels[a]) != (new_label := labels[b]):
            labels = [new_label if label == old_label else label for label in labels]
    return labels


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component, or None if there is none."""
    labels = label_components(len(ids), edges)
    return [
        min(
            (
                i
                for i, other_label in zip(ids, labels)
                if other_label == label and i is not None
            ),
            default=None,
        )
        for label in labels
    ]

"""Five-stage pipeline that cleans and tokenizes raw documents. Each stage consumes the previous stage's full output.

A stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels`
and `benchmark` tables. Every stage except the last preserves its input columns, regardless of their names.
Null or empty text is never treated as a duplicate or as contaminated, and produces no tokens. Long text is
not truncated. Nulls in other columns pass through, duplicate rows are reduced to one, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from footfall.llm import bpe, decontamination, jaccard
from footfall.llm.pieces import vocabulary_path
from footfall.llm.pii import PiiDetector
from footfall.llm.queries import RANKS_FILE, table, toxicity_model
from footfall.llm.tasks import store
from footfall.plans.workspace import release
from footfall.session import build_session
from footfall.sources import files


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the labelled documents in `sf_dir`."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` to the length of the redacted text."""
    redacted_df = PiiDetector.fit(docs).redact(docs)
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the tokens decode back to the original text)."""
    encoded_df = bpe.encode_documents(docs, vocabulary_path(RANKS_FILE), decode=True)
    round_trips = col("decoded") == coalesce("text", lit(""))
    n_tokens = size("token_ids").cast("long")
    return encoded_df.withColumns(
        {"n_tokens": n_tokens, "round_trips": round_trips}
    ).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Run the pipeline on a directory of tables and write the result as Parquet to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("footfall corpus pipeline")
    files.require_absent(spark, args.output)
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

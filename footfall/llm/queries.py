"""Queries that run the corpus operators on a directory of tables, each stored as `<name>.parquet`.

Large outputs, such as texts and token ids, are reported as digests so that runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    try_sum,
)

from footfall.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    jaccard,
    substrings,
    token_files,
    url_filter,
)
from footfall.llm.language import LanguageIdentifier
from footfall.llm.pieces import vocabulary_path
from footfall.llm.pii import PiiDetector
from footfall.llm.tasks import store
from footfall.llm.toxicity import ToxicityModel
from footfall.llm.vector_codes import compress_vectors
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import create_scratch_folder
from footfall.sources import files

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and near-duplicate group at a Jaccard threshold of 0.8."""
    return jaccard.JaccardJoin(table(spark, data_dir, "documents")).groups()


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i, len(w) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM lowered)
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY i <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write the documents to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = files.join(create_scratch_folder(spark), "tokens")
    tokenizer_path = tokenizer_path or vocabulary_path(TOKENIZER_FILE)
    token_files.write_token_files(
        table(spark, data_dir, "documents"), tokenizer_path, output_dir, END_ID
    )
    tokens = token_files.read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word passages and return each document's word counts and a digest of the remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        table(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i, len(w) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM documents)
), passages AS (
    SELECT *,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), repeats AS (
    SELECT *, i + 19 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, i) > 1 AS again FROM passages
), judged AS (
    SELECT doc_id, i, word, bool_or(again) OVER (PARTITION BY doc_id ORDER BY i ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(
        docs, ranks_path or vocabulary_path(RANKS_FILE), decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents outside the holdout set."""
    return ToxicityModel.fit(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "labels").filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity_model(spark, data_dir).score(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all its spans as `kind:start:end`."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span["base"])
    counts = [
        (size(base_spans) - size(array_remove(base_spans["kind"], kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    digest = sha2(_format_spans(base_spans), 256).alias("base_sha256")
    return (
        PiiDetector.fit(docs)
        .find(docs)
        .select("doc_id", *counts, digest, _format_spans(col("spans")).alias("spans"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine similarity threshold of 0.98, its group and a keep flag."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    docs = table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(~held_out())).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the item with the highest overlap."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark).drop("tiles")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 8-byte code in hex, its squared error, its label's total error and the codebook digest."""
    compressed = compress_vectors(
        table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    )
    # Wrap the join key in a struct to make the join null-safe.
    encoded = compressed.rows.withColumn("label", struct("label"))
    label_errors = encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    return skew_aware_join(encoded, store(label_errors), ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(compressed.codebooks_sha256()).alias("codebooks_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[str] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, falling back to the terms in the URL."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(
        pages, url_filter.parse_rule_list(spark, rules)
    )
    return classified.drop("url").withColumn("terms", array_join("terms", ","))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")

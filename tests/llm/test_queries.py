"""Tests for the corpus queries against the sample tables."""

import os
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.bpe import Vocabulary
from footfall.llm.pieces import SPLIT_PATTERN, vocabulary_path
from tests.brute_force import auc
from tests.llm.test_pii import reference_spans


def column(data_dir, table_name, value_col, key_col="doc_id"):
    arrow_table = pq.read_table(os.path.join(data_dir, f"{table_name}.parquet"))
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )


def hash_text(text):
    return sha256(text.encode()).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["near_duplicate_groups", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        conn.register(
            "documents", pq.read_table(os.path.join(sample_dir, "documents.parquet"))
        )
        assert sorted(query(spark, sample_dir).collect()) == sorted(
            conn.sql(sql).fetchall()
        )


def test_token_files_match_hugging_face_token_ids(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))
    expected = []
    offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.token_file_contents(spark, sample_dir).collect()) == expected


def test_bpe_digests_match_tiktoken(spark, sample_dir, texts):
    ranks = Vocabulary.read(vocabulary_path(queries.RANKS_FILE)).ranks
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = {doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()}
    expected = [
        (i, len(ids), hash_text(",".join(map(str, ids))), hash_text(texts[i]))
        for i, ids in encoded.items()
    ]
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_personal_data_includes_reference_spans_and_flags_no_clean_documents(
    spark, sample_dir, texts
):
    results = queries.personal_data(spark, sample_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (*counts, hash_text(",".join(formatted_spans)))
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            formatted_spans
        ) == bool(row.spans)


@pytest.fixture(scope="module")
def toxicity(spark, large_dir):
    return (
        column(large_dir, "labels", "toxic"),
        queries.toxicity_scores(spark, large_dir).collect(),
    )


def test_toxicity_auc_and_accuracy_on_held_out_documents(toxicity):
    labels, predictions = toxicity
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in labels
    ]
    # About 1 in 16 documents labelled toxic is junk text with no toxic words, which no model can detect.
    assert (
        auc(
            *(
                [row.score for row in held_out_rows if labels[row.doc_id] == label]
                for label in (1, 0)
            )
        )
        > 0.95
    )
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


@pytest.mark.parametrize("language", ["en", "de", "fr", "es"])
def test_toxicity_recall_per_language_on_held_out_documents(
    toxicity, large_dir, language
):
    (labels, predictions), languages = toxicity, column(large_dir, "documents", "lang")
    toxic_rows = [
        row
        for row in predictions
        if row.held_out and labels.get(row.doc_id) and languages[row.doc_id] == language
    ]
    assert np.mean([row.predicted for row in toxic_rows]) > 0.8


def test_language_identification_accuracy_on_held_out_documents(spark, large_dir):
    languages = column(large_dir, "documents", "lang")
    predictions = queries.document_languages(spark, large_dir).collect()
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.99
    )


def test_flags_documents_quoting_benchmark_as_contaminated(spark, sample_dir, texts):
    benchmark_items = [
        " ".join(text.lower().split())
        for text in column(sample_dir, "benchmark", "text", "item_id").values()
    ]
    expected_ids = {
        i
        for i, text in texts.items()
        if any(item in " ".join(text.lower().split()) for item in benchmark_items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) < 1.3 * len(expected_ids)
    )


def test_embedding_links_match_brute_force(spark, sample_dir, tmp_path):
    sample_vectors, sample_labels = (
        list(column(sample_dir, "embeddings", name, "vec_id").values())
        for name in ("embedding", "label")
    )
    # The sample has no near-duplicates, so inject some: pairs, plus one group larger than the window.
    source_indices = [*range(60), *[60] * 80]
    rng = np.random.default_rng(0)
    near_duplicates = (
        np.take(sample_vectors, source_indices, axis=0)
        + rng.normal(size=(len(source_indices), 64)) * 0.012
    )
    vectors = np.vstack([sample_vectors, near_duplicates])
    labels = np.append(sample_labels, np.take(sample_labels, source_indices))
    embeddings = pa.table(
        {"vec_id": range(len(labels)), "embedding": vectors.tolist(), "label": labels}
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_degrees = (
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    actual = sorted(queries.near_duplicate_embeddings(spark, str(tmp_path)).collect())
    assert [
        row.n_links for row in actual
    ] == expected_degrees.tolist() and expected_degrees.max() == 80

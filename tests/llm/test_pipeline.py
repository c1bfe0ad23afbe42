"""End-to-end tests for the corpus pipeline. All injected PII is synthetic."""

from pyspark.sql.functions import col

import corpus_pipeline
from footfall.llm.pii_patterns import pattern_spans
from footfall.llm.queries import table
from footfall.llm.tasks import store
from tests.llm.corpus import create_df, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_affects_only_its_target_documents(spark, large_dir):
    labelled_df = table(spark, large_dir, "documents").join(
        table(spark, large_dir, "labels"), "doc_id"
    )
    labelled_df = labelled_df.filter(
        "quality = 1 AND lang = 'en' AND n_chars > 2000"
    ).orderBy("doc_id")
    toxic_text = labelled_df.filter("toxic = 1").first().text
    benchmark_text = table(spark, large_dir, "benchmark").first().text
    clean_texts = [
        row.text
        for row in labelled_df.filter(
            (col("toxic") == 0) & ~col("text").rlike("[0-9]")
        ).take(4)
    ]
    # Reverse the word order so these texts share no passage with the benchmark.
    clean_texts = [" ".join(reversed(text.split())) for text in clean_texts]
    texts = [
        clean_texts[0],
        toxic_text,
        clean_texts[0] + " the",
        f"{clean_texts[1]} {benchmark_text}",
        f"{clean_texts[2]} ada@mail.example",
        None,
        "",
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (None, f"{clean_texts[3]} " * 300, "en", "web", 1)]

    docs_df, ids_per_stage = (
        with_clashing_columns(
            create_df(spark, rows, DOCUMENT_SCHEMA), "spans", "predicted"
        ),
        [],
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, large_dir))
        ids_per_stage.append(
            [row.doc_id for row in docs_df.select("doc_id").orderBy("doc_id").collect()]
        )
    assert ids_per_stage == [
        [None, 0, 0, 2, 3, 4, 5, 6],
        [None, 0, 3, 4, 5, 6],
        *[[None, 0, 4, 5, 6]] * 3,
    ]
    output_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert (output_by_id[4].text, output_by_id[4].n_chars) == (
        f"{clean_texts[2]} [EMAIL]",
        len(clean_texts[2]) + 8,
    )
    assert (output_by_id[0].text, output_by_id[5].text, output_by_id[5].token_ids) == (
        clean_texts[0],
        None,
        [],
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in output_by_id.values()
    )


def test_all_stages_handle_empty_input(spark, sample_dir):
    docs_df = create_df(spark, [], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, sample_dir))
    assert docs_df.count() == 0


def test_pipeline_cleans_sample_corpus_and_retains_most_documents(spark, sample_dir):
    rows = (
        corpus_pipeline.run(spark, sample_dir).select("text", "round_trips").collect()
    )
    assert 0.7 < len(rows) / table(spark, sample_dir, "documents").count() < 0.9
    assert len({row.text for row in rows}) == len(rows)
    assert all(row.round_trips and not pattern_spans(row.text) for row in rows)

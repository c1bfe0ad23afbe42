import pickle
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex, xxhash64

from footfall.llm import count_min
from footfall.llm.bloom import BloomFilter
from footfall.llm.components import connected_components, find_roots
from footfall.llm.tasks import with_computed_columns, one_heap
from footfall.llm.words import KarpRabin, Words, normalized_words
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    label_components,
    generate_text,
    tokenize,
)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.text("ab \n\x00é", max_size=90) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        max_size=6,
    )
)
def test_word_and_ngram_hashes_match_iff_values_are_equal(texts):
    words = Words(pa.array(["skipped", *texts]).slice(1))
    expected_words = [word for text in texts for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(expected_words))
        == len(set(words.hashes))
        == len(set(zip(expected_words, words.hashes)))
    )
    starts, _ = words.windows(3)
    ngrams = [tuple(expected_words[start : start + 3]) for start in starts]
    hashes = KarpRabin(words.hashes).of(starts, 3)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_normalized_words_ignore_case_and_punctuation_and_split_han_characters():
    words = normalized_words(pa.array(["“Élan”, it’s—汉字!", "élan it s 汉 字"]))
    assert words.counts.tolist() == [5, 5]
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()


def test_with_computed_columns_keeps_other_columns_replaces_output_and_repairs_utf8(
    spark,
):
    invalid_utf8_df = create_documents_df(spark, [(1, "x")]).withColumn(
        "text", unhex(lit("61ff")).cast("string")
    )
    result_df = with_computed_columns(
        invalid_utf8_df,
        lambda texts: [[len(text) for text in texts.to_pylist()]],
        "score long",
    )
    assert result_df.collect() == [(1, "a�", *CONFLICTING_COLUMNS[:-1], 2)]
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS[:-1], "score"]


def test_restores_default_memory_pool_after_exception():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(IndexError), one_heap():
        backend_array = pa.array([pa.default_memory_pool().backend_name])
        backend_array.take([1])
    assert (backend_array.to_pylist(), pa.default_memory_pool().backend_name) == (
        ["system"],
        original_backend,
    )


def test_small_bloom_filter_serializes_compactly_and_matches_exactly_its_keys(spark):
    keys_df = spark.range(6000).select("id", xxhash64("id").alias("key"))
    keys = keys_df.toArrow()["key"].to_numpy()
    serialized = pickle.dumps(BloomFilter(keys_df.filter("id < 3000"), col("key")))
    assert len(serialized) < 1 << 19
    assert pickle.loads(serialized).passing(keys).tolist() == list(range(3000))
    assert BloomFilter(keys_df.limit(0), col("key")).passing(keys).tolist() == []


def test_sketch_never_underestimates_and_rarely_overestimates_singletons(spark):
    texts = [generate_text(seed, 200, vocabulary=30_000) for seed in range(60)]
    corpus = count_min.HashPartitionedCorpus(
        create_documents_df(spark, enumerate(texts)), block_bytes=8000
    )
    num_shards = corpus.count

    def get_word_levels(block, block_estimates):
        words = " ".join(block["text"].to_pylist()).split()
        return [
            words,
            count_min.get_frequency_levels(
                Words(block["text"]).hashes, block_estimates, num_shards
            ),
        ]

    estimates = count_min.estimate_key_counts(
        corpus, lambda block: Words(block["text"]).hashes
    )
    levels = set(
        corpus.map_with(estimates, get_word_levels, "word string, level int").collect()
    )
    counts = Counter(" ".join(texts).split())
    assert len(levels) == len(counts)
    assert all(level >= int(8 * np.log2(counts[word])) for word, level in levels)
    assert np.mean([level > 0 for word, level in levels if counts[word] == 1]) < 0.03


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_find_roots_returns_min_node_of_each_component(edges):
    labels = label_components(30, edges)
    assert find_roots(30, *np.array(edges, int).reshape(-1, 2).T).tolist() == [
        labels.index(label) for label in labels
    ]


def test_connected_components_resolves_chain_and_star_across_chunks(spark):
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1100)]
    Random(0).shuffle(edges)
    labels = dict(
        connected_components(
            create_df(spark, edges, "a long, b long"), chunk_links=40
        ).collect()
    )
    assert len(labels) == 251
    assert (
        len(set(labels.values()))
        == len({(node >= 1000, label) for node, label in labels.items()})
        == 2
    )


def test_sketch_fragment_count_grows_at_most_linearly_with_corpus_size():
    assert count_min.block_count(0) == 0
    assert count_min.block_count(5000 * count_min.BLOCK_BYTES) == 5000
    assert [
        count_min.block_count(size) ** 2 / size for size in (10**12, 10**14)
    ] == [0.01, 0.01]

from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from footfall.llm import jaccard
from footfall.llm.jaccard import JaccardJoin, build_bitmaps, drop_near_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    min_component_ids,
    tokenize,
)


def shingles(text, width=5):
    words = tokenize((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets, percent=80):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


@pytest.fixture(scope="module")
def rows():
    sliding_words = generate_text(1, 400).split()
    threshold_words = generate_text(2, 104).split()
    boilerplate = generate_text(3, 90)
    long_text = generate_text(4, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(sliding_words[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(threshold_words[:count]) for count in (104, 84, 68, 55)),
        *(
            f"{boilerplate} {generate_text(100 + count, count)}"
            for count in range(4, 40, 2)
        ),
        *(
            f"{generate_text(8, 200 - count % 3 * 15)} {generate_text(300 + count, count)}"
            for count in range(5, 55)
        ),
        *(
            apply_random_edits(generate_text(5, 120), seed, seed % 7)
            for seed in range(90)
        ),
        *(
            apply_random_edits(generate_text(200 + seed // 3, 60), seed, 2)
            for seed in range(45)
        ),
        *(generate_text(seed, 40, vocabulary=2) for seed in range(25)),
        *[generate_text(6, 30)] * 40,
        long_text,
        apply_random_edits(long_text, 0, 300),
    ]
    base_rows = [((i * 37) % 1009 - 20, text) for i, text in enumerate(texts)]
    return [
        *base_rows,
        base_rows[40],
        (None, generate_text(6, 30)),
        (None, generate_text(7, 30)),
        (None, None),
        (5000, "p"),
        (5000, "q"),
    ]


@pytest.mark.parametrize(
    "width, percent, sizes", [(5, 80, {}), (5, 80, {"tile_shingles": 900}), (2, 55, {})]
)
def test_groups_and_pairs_match_brute_force(spark, rows, width, percent, sizes):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]
    join = JaccardJoin(
        create_documents_df(spark, rows), width, percent, block_bytes=50_000, **sizes
    )
    expected = zip(
        ids,
        map(len, shingle_sets),
        min_component_ids(ids, find_similar_pairs(shingle_sets, percent)),
    )
    assert Counter(map(tuple, join.groups().collect())) == Counter(expected)

    distinct = list(set(shingle_sets))
    overlaps = [
        (len(distinct[i] & distinct[j]), len(distinct[i] | distinct[j]))
        for i, j in find_similar_pairs(distinct, percent)
    ]
    assert Counter(
        (pair.n_shared, pair.n_union) for pair in join.pairs().collect()
    ) == Counter(overlaps)
    assert join.members().select("set_id").distinct().count() == len(distinct)


def test_large_near_duplicate_group_has_bounded_tile_replication(spark):
    rows = [(number, f"{generate_text(1, 100)} own{number}") for number in range(3000)]
    join = JaccardJoin(create_documents_df(spark, rows), tile_shingles=5000)
    with mock.patch.object(jaccard, "map_batches", wraps=jaccard.map_batches) as spy:
        assert join.groups().groupBy("component_id").count().collect() == [(0, 3000)]
    assert sum(call.args[0].count() for call in spy.call_args_list) <= 3 * len(rows)


def test_shared_boilerplate_generates_no_candidate_pairs(spark):
    join = JaccardJoin(
        create_documents_df(
            spark,
            [
                (n, f"{generate_text(0, 100)} {generate_text(n, 40)}")
                for n in range(1, 500)
            ],
        )
    )
    with mock.patch.object(jaccard, "map_batches", wraps=jaccard.map_batches) as spy:
        assert join.pairs().count() == spy.call_args.args[0].count() == 0


@pytest.mark.parametrize(
    "bare_templates, groups, tile_rows_per_page", [(0, 1500, 0), (1, 1, 4.2)]
)
def test_pages_sharing_a_template_are_not_compared_pairwise(
    spark, bare_templates, groups, tile_rows_per_page
):
    rows = [
        (n, f"{generate_text(0, 344)} {generate_text(n, 60)}") for n in range(1, 1501)
    ] + [(0, generate_text(0, 344))] * bare_templates
    join = JaccardJoin(create_documents_df(spark, rows), tile_shingles=20_000)
    with mock.patch.object(jaccard, "map_batches", wraps=jaccard.map_batches) as spy:
        assert join.groups().select("component_id").distinct().count() == groups
    assert sum(
        call.args[0].count() for call in spy.call_args_list
    ) <= tile_rows_per_page * len(rows)


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(0, 2**64, 120, np.uint64)
    shingle_sets = [
        np.unique(rng.choice(hash_pool, size)) for size in rng.integers(1, 300, 30)
    ]
    for (a, bitmap_a), (b, bitmap_b) in combinations(
        zip(shingle_sets, build_bitmaps(shingle_sets)), 2
    ):
        assert (
            len(np.setxor1d(a, b)) / 2
            <= np.bitwise_count(bitmap_a ^ bitmap_b).sum()
            <= len(np.setxor1d(a, b))
        )


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [(3, text + " more"), (None, other_text), (8, None), (9, "")]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin(create_documents_df(spark, [])).groups().collect() == []

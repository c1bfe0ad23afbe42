from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import decontamination
from footfall.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    greedy_tiles,
)
from footfall.llm.words import mix64
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    create_df,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (
                    i + n < len(item)
                    and j + n < len(text)
                    and item[i + n] == text[j + n]
                ):
                    n += 1
                longest_match = max(longest_match, (i, j, n), key=lambda tile: tile[2])
        i, j, n = longest_match
        if n < min_match:
            return tiles
        tiles.append(longest_match)
        item[i : i + n], text[j : j + n] = [-1] * n, [-2] * n


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, text, min_match):
    hashed = (mix64(np.array(values, np.uint64)) for values in (item, text))
    assert greedy_tiles(*hashed, min_match) == reference_tiles(item, text, min_match)


def test_contamination_flags_match_all_pairs_tiling(spark):
    items = [generate_text(seed, 16, vocabulary=4) for seed in range(6)] + [
        generate_text(9, 30)
    ]
    texts = [generate_text(100 + seed, 60, vocabulary=4) for seed in range(40)] + [
        apply_random_edits(items[-1], n, n) for n in range(20)
    ]
    results = flag_contaminated(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, enumerate(items), BENCHMARK_SCHEMA),
    ).collect()
    assert (
        len(results) == len(texts)
        and 10 < sum(row.contaminated for row in results) < 55
    )
    for row in results:
        tilings = [
            sorted(reference_tiles(item.split(), texts[row.doc_id].split(), 4))
            for item in items
        ]
        coverages = [
            sum(tile[2] for tile in tiles) / len(item.split())
            for item, tiles in zip(items, tilings)
        ]
        best_item_id = coverages.index(max(coverages))
        num_matches = sum(coverage >= 0.5 for coverage in coverages)
        assert row[1:] == (
            (
                True,
                num_matches,
                best_item_id,
                coverages[best_item_id],
                tilings[best_item_id],
            )
            if num_matches
            else (False, 0, None, 0.0, None)
        )


def test_shared_boilerplate_creates_no_candidate_pairs_but_counts_towards_coverage(
    spark,
):
    boilerplate = generate_text(0, 14)
    benchmark_df = create_df(
        spark,
        [(n, f"{boilerplate} {generate_text(n, 16)}") for n in range(1, 301)],
        BENCHMARK_SCHEMA,
    )
    clean_rows = [
        (n, f"{generate_text(1000 + n, 20)} {boilerplate}") for n in range(1, 301)
    ]
    contaminated_row = (
        0,
        " ".join([*generate_text(7, 16).split()[5:9], "and", boilerplate]),
    )
    shared_seeds = decontamination._shared_seeds
    with mock.patch.object(
        decontamination, "_shared_seeds", wraps=shared_seeds
    ) as shared_seeds_spy:
        result_df = flag_contaminated(
            create_documents_df(spark, [*clean_rows, contaminated_row]), benchmark_df
        ).filter("contaminated")
    assert result_df.collect() == [(0, True, 1, 7, 18 / 30, [(0, 5, 14), (19, 0, 4)])]
    assert shared_seeds(*shared_seeds_spy.call_args.args).count() == 12


def test_dominant_shared_template_causes_no_false_positives(spark):
    template = generate_text(0, 11)
    items = [(n, f"{template} {generate_text(n, 10)}") for n in range(1, 101)] + [
        (101, f"{template} seven")
    ]
    clean_rows = [
        (n, f"{generate_text(1000 + n, 20)} {template} {generate_text(n, 3)}")
        for n in range(1, 501)
    ]
    contaminated_rows = [
        (-1, items[0][1]),
        (-2, f"{generate_text(2, 10)} so {template}"),
        (-101, f"{template}: Seven!"),
    ]
    shared_seeds = decontamination._shared_seeds
    with mock.patch.object(
        decontamination, "_shared_seeds", wraps=shared_seeds
    ) as shared_seeds_spy:
        result_df = flag_contaminated(
            create_documents_df(spark, clean_rows + contaminated_rows),
            create_df(spark, items, BENCHMARK_SCHEMA),
        )
    assert sorted(row[:5] for row in result_df.filter("contaminated").collect()) == [
        (-n, 1, 1, n, 1) for n in (101, 2, 1)
    ]
    assert shared_seeds(*shared_seeds_spy.call_args.args).select(
        "text_key", "item_key"
    ).distinct().count() == len(contaminated_rows)


def test_short_items_require_full_match(spark):
    items = [(1, "Name three primes."), (2, "Two words"), (3, "yes"), (4, "?!")]
    expected_item_ids = {
        **{
            "name three primes": 1,
            f"{generate_text(1, 50)} NAME THREE PRIMES, {generate_text(2, 50)}": 1,
            "name three": None,
        },
        **{
            "primes three name": None,
            "two, words": 2,
            "just two words": None,
            "Yes!": 3,
            "yes yes": None,
            "?!": None,
        },
    }
    result_df = flag_contaminated(
        create_documents_df(spark, enumerate(expected_item_ids)),
        create_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert [row.item_id for row in sorted(result_df.collect())] == list(
        expected_item_ids.values()
    )


@pytest.fixture(scope="module")
def planted(spark):
    item_words = generate_text(1, 30).split()
    shuffled = " ... ".join(
        " ".join(item_words[start : start + 5]).upper()
        for start in (20, 0, 25, 10, 5, 15)
    )
    contaminated_rows = [
        (1, shuffled),
        (None, shuffled),
        (None, shuffled),
        (2, f"{generate_text(2, 200_000)} {' '.join(item_words[:15])}"),
    ]
    clean_rows = [
        (3, " ".join(item_words[:14])),
        (3, " ".join(item_words[:6] * 50)),
        (None, "x"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    items = [
        (8, " ".join(item_words)),
        (7, ", ".join(item_words)),
        (None, " ".join(item_words)),
        (1, None),
        (2, ""),
        (3, "two"),
    ]
    return (
        contaminated_rows,
        clean_rows,
        with_clashing_columns(
            create_df(spark, items, BENCHMARK_SCHEMA), "size", "words"
        ),
    )


def test_flags_reordered_and_embedded_passages_but_not_edge_case_rows(spark, planted):
    contaminated_rows, clean_rows, benchmark_df = planted
    results = flag_contaminated(
        create_documents_df(spark, contaminated_rows + clean_rows), benchmark_df
    ).collect()
    assert len(results) == len(contaminated_rows + clean_rows)
    flagged = Counter(
        (row.doc_id, row.n_items, row.item_id, row.coverage)
        for row in results
        if row.contaminated
    )
    assert flagged == Counter(
        [(1, 2, 7, 1.0), (None, 2, 7, 1.0), (None, 2, 7, 1.0), (2, 2, 7, 0.5)]
    )


def test_drop_contaminated_preserves_clean_rows(spark, planted):
    contaminated_rows, clean_rows, benchmark_df = planted
    results = drop_contaminated(
        create_documents_df(spark, contaminated_rows + clean_rows), benchmark_df
    ).collect()
    assert Counter(map(tuple, results)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_empty_tables(spark, planted):
    contaminated_rows, _, benchmark_df = planted
    assert (
        flag_contaminated(create_documents_df(spark, []), benchmark_df).collect() == []
    )
    assert drop_contaminated(
        create_documents_df(spark, contaminated_rows),
        create_df(spark, [], BENCHMARK_SCHEMA),
    ).count() == len(contaminated_rows)

from collections import Counter

import pytest

from footfall.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    tokenize,
)


def brute_force_dedup(rows, window):
    def get_ngrams(text):
        words = tokenize(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    def get_rank(doc_id):
        return float("inf") if doc_id is None else doc_id

    min_ranks = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text):
            min_ranks[ngram] = min(min_ranks.get(ngram, float("inf")), get_rank(doc_id))
    for doc_id, text in rows:
        seen, removed_positions = set(), set()
        for start, ngram in enumerate(get_ngrams(text)):
            if ngram in seen or min_ranks[ngram] < get_rank(doc_id):
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(tokenize(text)) if i not in removed_positions
        ]
        yield doc_id, " ".join(remaining_words), len(tokenize(text)), len(
            removed_positions
        )


@pytest.mark.parametrize(
    "window, block_bytes", [(20, 1 << 20), (20, 20_000), (3, 60_000), (1, 1 << 20)]
)
def test_passage_deduplication_matches_brute_force(spark, window, block_bytes):
    passage = generate_text(1, 55)
    long_text = generate_text(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(10 + seed, seed)} {passage} {generate_text(100 + seed, 30)}"
            for seed in range(40)
        ),
        *(apply_random_edits(generate_text(3, 200), seed, 4) for seed in range(20)),
        *(" ".join(passage.split()[:count]) for count in (19, 20, 21)),
        passage.upper(),
        f"{long_text} {long_text[:3000]}",
    ]
    rows = [((i * 37) % 1009 - 20, text) for i, text in enumerate(texts)]
    rows += [
        (None, passage),
        (None, generate_text(4, 30)),
        (None, generate_text(4, 30)),
        *[(2000, generate_text(5, 30))] * 2,
        (2000, passage),
    ]
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), window, block_bytes
    ).collect()
    normalized = [
        (row.doc_id, " ".join(tokenize(row.text)), row.n_words, row.n_removed)
        for row in actual
    ]
    assert Counter(normalized) == Counter(brute_force_dedup(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " Title\n\na\tb  c\nThe  end\n"), (3, "a b c")]
    actual = (
        remove_repeated_passages(create_documents_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["a b c", " Title\n\nThe  end\n", ""]


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, "", 0, 0)])])
def test_handles_empty_input_and_null_text(spark, rows, expected):
    assert (
        remove_repeated_passages(create_documents_df(spark, rows)).collect() == expected
    )

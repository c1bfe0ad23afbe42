import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.language import CrossParser, LanguageIdentifier
from footfall.llm.queries import held_out, table
from tests.llm.corpus import create_documents_df, create_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ENGLISH = (
    "the weather is fine and the children are playing in the garden with their friends"
)
GERMAN = "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten hinter dem Haus"


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_phrase_count_matches_greedy_longest_match_search(reference, text):
    count, remaining = 0, text
    while remaining:
        count += 1
        remaining = remaining[
            max(
                1,
                *(
                    size
                    for size in range(len(remaining) + 1)
                    if remaining[:size] in reference
                ),
            ) :
        ]
    assert CrossParser(reference.encode()).phrases(
        np.frombuffer(text.encode(), np.uint8)[:, None]
    ) == [count]


def reference_parse(reference, text):
    """Greedily parse `text` against `reference` and return the phrase and unmatched byte counts."""
    num_phrases = num_unmatched = start = 0
    while start < len(text):
        end = start
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases = num_phrases + 1
        num_unmatched = num_unmatched + (end == start)
        start = max(end, start + 1)
    return [num_phrases, num_unmatched]


def test_long_text_counts_and_predictions_match_reference_parse():
    rng = Random(0)
    wide, narrow = (
        "".join(rng.choices(alphabet, k=size))
        for alphabet, size in (("abcdé", 6000), ("abc", 900))
    )
    references = {"wide": wide, "narrow": narrow, "periodic": "ab" * 350, "tiny": "cab"}
    texts = [
        wide[100:5000],
        narrow * 6,
        "ab" * 4000,
        "a" * 1024,
        "cab",
        "cab" * 700,
        "xyz" * 400,
        wide[::-1],
    ]
    texts += [
        "".join(
            wide[start:][: rng.randrange(1500)] for start in rng.sample(range(6000), 6)
        )
        for _ in range(20)
    ]
    model = LanguageIdentifier(
        {lang: reference.encode() for lang, reference in references.items()}
    )
    counts = [
        [
            reference_parse(reference, text.encode())
            for reference in model.references.values()
        ]
        for text in texts
    ]
    assert model.phrase_counts(pa.array(texts)).tolist() == counts and counts[0][0] == [
        1,
        0,
    ]

    phrase_bits = [
        math.log2(len(reference)) + 4 for reference in model.references.values()
    ]
    costs = [
        [
            (n - 1) * bits + 8 * num_unmatched
            for (n, num_unmatched), bits in zip(text_counts, phrase_bits)
        ]
        for text_counts in counts
    ]
    assert model.predict(pa.array(texts))[0].tolist() == [
        [*model.references][text_costs.index(min(text_costs))] for text_costs in costs
    ]


def test_single_example_languages_are_detected_without_hurting_accuracy(
    spark, sample_dir
):
    docs_df = table(spark, sample_dir, "documents").select("doc_id", "text", "lang")
    rare_rows = [
        (-1, "Ciao", "it"),
        (-2, "Pa's wijze lynx bezag vroom het fikse aquaduct", "nl"),
        (-3, "я", "ru"),
    ]
    model = LanguageIdentifier.fit(
        docs_df.filter(~held_out()).union(create_df(spark, rare_rows, LABELLED_SCHEMA))
    )
    held_out_docs = docs_df.filter(held_out()).toArrow()
    assert (
        np.mean(
            model.predict(held_out_docs["text"].combine_chunks())[0]
            == held_out_docs["lang"].to_numpy()
        )
        > 0.99
    )
    assert model.predict(pa.array([text for _, text, _ in rare_rows]))[0].tolist() == [
        "it",
        "nl",
        "ru",
    ]


def test_phrase_counts_are_independent_of_batching():
    model = LanguageIdentifier({"en": ENGLISH.encode(), "de": GERMAN.lower().encode()})
    texts = ["", ENGLISH * 9 + " ", " ... " + GERMAN, "x"]
    unbatched_counts = [
        model.phrase_counts(pa.array([text]))[0].tolist() for text in texts
    ]
    assert model.phrase_counts(pa.array(texts)).tolist() == unbatched_counts


def test_handles_edge_case_rows_and_long_text_with_foreign_prefix(spark):
    labelled_rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, GERMAN, "de"),
        (3, None, "fr"),
        (4, "hola", None),
    ]
    model = LanguageIdentifier.fit(create_df(spark, labelled_rows, LABELLED_SCHEMA))
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 + 34 🙂", "und"),
        ("THE CHILDREN ARE FINE", "en"),
        *[("die Kinder sind im Haus", "de")] * 2,
        (f"{ENGLISH} " * 2000 + f"{GERMAN} " * 20_000, "de"),
    ]
    predictions = model.identify(
        create_documents_df(spark, [(None, text) for text, _ in expected])
    ).collect()
    assert Counter((row.text, row.lang_pred) for row in predictions) == Counter(
        expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    assert model.identify(create_documents_df(spark, [])).collect() == []


def test_breaks_ties_alphabetically():
    languages, scores = LanguageIdentifier({"b": b"same", "a": b"same"}).predict(
        pa.array(["same"])
    )
    assert (languages[0], scores[0]) == ("a", 0.5)


def test_empty_training_set_predicts_undetermined(spark):
    predictions_df = LanguageIdentifier.fit(
        create_df(spark, [], LABELLED_SCHEMA)
    ).identify(create_documents_df(spark, [(1, ENGLISH)]))
    assert predictions_df.select("lang_pred", "score").collect() == [("und", 0.0)]


def test_references_respect_sample_size_limit(spark):
    labelled_df = create_df(
        spark,
        [(n, f"{ENGLISH} {n} " * 50, "ab"[n % 2]) for n in range(40)],
        LABELLED_SCHEMA,
    )
    assert (
        3000
        < sum(
            map(
                len,
                LanguageIdentifier.fit(
                    labelled_df, sample_chars=4000
                ).references.values(),
            )
        )
        <= 4010
    )
    with pytest.raises(ValueError):
        LanguageIdentifier.fit(labelled_df, sample_chars=500)

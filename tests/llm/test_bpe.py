import base64
import codecs
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.bpe import (
    Transducer,
    Utf8StreamDecoder,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from footfall.llm.pieces import ID_TYPE, SPLIT_PATTERN, PieceCache, vocabulary_path
from footfall.llm.queries import RANKS_FILE
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
)

EDGE_CASE_CHARS = "aest'lL ,.\n\t\r1٣é汉🙂́   　\x85\x1c\x00-_"


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(RANKS_FILE)


@pytest.fixture(scope="module")
def ranks(path):
    with open(path, "rb") as ranks_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.read(path)


@settings(database=None, deadline=None, max_examples=300)
@given(texts=st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert vocabulary.decode(ids) == texts


def test_encoding_of_concatenated_tokens_matches_tiktoken(vocabulary, library, ranks):
    rng = Random(0)
    tokens = [token.decode(errors="ignore").strip() for token in ranks]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(3000)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize(
    "word",
    ["a" * 3000, "-" * 3000, "thereafter" * 300, "汉字" * 500],
    ids=lambda word: word[:3],
)
def test_lookahead_is_bounded_for_long_words_despite_arc_eviction(ranks, library, word):
    transducer = Transducer(ranks, max_arcs=7)
    state = b""
    for byte in word.encode():
        state, _ = transducer.arc(state, byte)
        assert len(state) < 100
    assert np.frombuffer(
        transducer.encode(word.encode()), ID_TYPE
    ).tolist() == library.encode_ordinary(word)


def test_full_cache_does_not_change_results():
    cache = PieceCache(
        lambda pieces: [np.array(list(piece), ID_TYPE).tobytes() for piece in pieces],
        capacity=5,
    )
    for text in (generate_text(seed, 40, vocabulary=20) for seed in range(5)):
        assert bytes(cache.encode(pa.array([text]))[0].tolist()) == text.encode()


def test_cache_evicts_long_and_least_recently_used_pieces():
    cache_misses = []

    def encode_pieces(pieces):
        cache_misses.append(pieces)
        return [np.array(list(piece), ID_TYPE).tobytes() for piece in pieces]

    cache = PieceCache(encode_pieces, capacity=2)
    long_piece = b"x" * 40
    for texts in (
        [b"a", b"b", long_piece],
        [b"a", b"c", long_piece],
        [b"c", b"b", b"a"],
        [],
    ):
        assert bytes(
            cache.encode(pa.array(texts, pa.string()))[0].tolist()
        ) == b"".join(texts)
    assert cache_misses == [[b"a", b"b", long_piece], [b"c", long_piece], [b"b"], []]


def test_decoding_long_text_has_low_memory_overhead(vocabulary, ranks):
    text = "aé" * 700_000
    ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)[
        np.frombuffer(text.encode(), np.uint8)
    ]
    id_lists = pa.ListArray.from_arrays([0, 3, 3, len(ids), len(ids)], ids)
    assert vocabulary.decode(id_lists.slice(0, 1)) == ["aé"]
    tracemalloc.start()
    try:
        decoded, (_, peak_bytes) = (
            vocabulary.decode(id_lists.slice(1)),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert decoded == ["", text[2:], ""]
    assert peak_bytes < 4 * len(ids)


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x9f\xa0\xbf\xc2\xe0\xe6\xed\xf0\xf4\xff"),
            max_size=4,
        ),
        max_size=8,
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.close()
    assert text == codecs.decode(bytes(sum(chunks, [])), "utf-8", "replace")


def test_stream_decoder_emits_complete_characters_immediately():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]


def test_documents_round_trip_and_preserve_columns(spark, path, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000, vocabulary=500)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = create_documents_df(spark, rows).withColumnRenamed("row", "token_ids")
    results = encode_documents(docs_df, path, decode=True).collect()
    assert Counter(row[:2] for row in results) == Counter(rows)
    for row in results:
        assert (row.token_ids, row.decoded) == (
            library.encode_ordinary(row.text or ""),
            row.text or "",
        )
        assert len(row) == len(CONFLICTING_COLUMNS) + 3 and row["a.b"] == "a.b"
    assert encode_documents(create_documents_df(spark, []), path).collect() == []


def test_invalid_ids_decode_to_replacement_characters(spark, path, ranks):
    ascii_id = ranks[b"a"]
    lead_byte_id = ranks[b"\xe6"]
    rows = list(
        enumerate(
            [
                None,
                [],
                [ascii_id, None, -5, 10**6, ascii_id],
                [ascii_id, lead_byte_id],
                [lead_byte_id, ascii_id],
            ]
        )
    )
    results = (
        decode_documents(
            create_df(spark, rows, "doc_id long, token_ids array<int>"), path
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in results] == ["", "", "a���a", "a�", "�a"]

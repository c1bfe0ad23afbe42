from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import vbyte
from footfall.llm.pieces import vocabulary_path
from footfall.llm.queries import TOKENIZER_FILE
from footfall.llm.token_files import (
    HuggingFaceEncoder,
    arrow_uri,
    read_shard,
    read_token_files,
    write_token_files,
)
from footfall.session import settings as spark_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.llm.test_bpe import EDGE_CASE_CHARS


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return HuggingFaceEncoder(path)


def test_vbyte_encodes_known_values_and_rejects_truncated_data():
    control, data = vbyte.encode(np.array([1, 256, 65536, 2**24, 255]))
    assert control.tolist() == [0b11100100, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]
    with pytest.raises(ValueError):
        vbyte.decode(control, data[:-1], 5)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_vbyte_round_trip(values):
    assert (
        vbyte.decode(*vbyte.encode(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


@settings(database=None, deadline=None, max_examples=300)
@given(text=st.text(EDGE_CASE_CHARS, max_size=40))
def test_chunked_encoding_matches_full_text_encoding(encoder, encode, text):
    assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_token_files_round_trip_all_documents_in_order(spark, path, encode, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80, vocabulary=50) for seed in range(60)),
        generate_text(1, 50_000, vocabulary=50),
    ]
    rows = [((i * 37) % 1009 - 20, text) for i, text in enumerate(texts)]
    rows += [(None, "last"), (2000, "b"), (2000, "a"), (2000, "a")]
    output_dir = tmp_path / "token files"
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            create_documents_df(spark, rows),
            path,
            str(output_dir),
            end_id=2,
            shard_tokens=500,
        )

    expected, token_stream = [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        ids = [*encode(text), 2]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert (
        read_token_files(spark, str(output_dir)).orderBy("start").collect() == expected
    )

    shards = sorted(output_dir.glob("shard-*"))
    assert len(shards) > 10
    assert (
        np.concatenate(
            [read_shard(str(output_dir), shard.name)[1] for shard in shards]
        ).tolist()
        == token_stream
    )
    assert sum(shard.stat().st_size for shard in shards) < 1.3 * len(token_stream)
    counts = Counter(token_stream)
    assert np.fromfile(output_dir / "ranks.bin", "<u4").tolist() == sorted(
        counts, key=lambda i: (-counts[i], i)
    )


def test_empty_input_writes_empty_output_and_overwrite_raises(spark, path, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(create_documents_df(spark, []), path, output_dir, end_id=2)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), path, output_dir, end_id=2)


def test_rejects_tokenizer_that_does_not_support_chunking():
    with pytest.raises(ValueError, match="byte-level"):
        HuggingFaceEncoder(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "path, uri",
    [
        ("s3a://made-up/a b", "s3://made-up/a%20b"),
        ("wasbs://made@up.example/a", "abfss://made@up.example/a"),
        ("hdfs://made.example:8020/a", "hdfs://made.example:8020/a"),
    ],
)
def test_converts_object_store_paths_to_arrow_uris(path, uri):
    assert arrow_uri(path) == uri

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.vector_codes import BOUNDS_DTYPE, CodebookHistory, compress_vectors
from tests.llm.corpus import CONFLICTING_COLUMNS, create_df, with_clashing_columns
from tests.support import create_arrow_table

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_codes(rows, parts=8, entries=16, steps=6, scale=4096):
    """Return `(vec_id, label, code, error)` per valid row and the codebooks, using brute-force product quantization."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    width = math.ceil(max(len(row[1]) for row in valid_rows) / parts)
    padded = [
        [math.floor(scale * x) for x in row[1]] + [0] * parts * width
        for row in valid_rows
    ]
    subvectors = [
        [vector[part * width : (part + 1) * width] for vector in padded]
        for part in range(parts)
    ]

    def find_nearest(point, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), n)
            for n, centroid in enumerate(codebook)
        )

    codebooks = [points[:entries] for points in subvectors]
    for points, codebook in list(zip(subvectors, codebooks)) * steps:
        assignments = [find_nearest(point, codebook)[1] for point in points]
        for cluster_id in set(assignments):
            cluster_points = [
                point
                for point, assigned_id in zip(points, assignments)
                if assigned_id == cluster_id
            ]
            codebook[cluster_id] = [
                sum(values) // len(cluster_points) for values in zip(*cluster_points)
            ]
    matches_per_row = zip(
        *(
            [find_nearest(point, codebook) for point in points]
            for points, codebook in zip(subvectors, codebooks)
        )
    )
    encoded_rows = [
        (row[0], row[2], bytes(n for _, n in matches), sum(d for d, _ in matches))
        for row, matches in zip(valid_rows, matches_per_row)
    ]
    return encoded_rows, codebooks


def assert_matches_reference(spark, rows, **options):
    expected, codebooks = reference_codes(rows, **options)
    result = compress_vectors(
        with_clashing_columns(
            create_df(spark, rows, SCHEMA), "vector", "tally", "Code"
        ),
        **options,
    )
    assert result.codebooks.tolist() == codebooks
    assert result.rows.columns == [
        "vec_id",
        "label",
        *CONFLICTING_COLUMNS,
        "vector",
        "tally",
        "code",
        "error",
    ]
    assert Counter(
        (*row[:2], bytes(row.code), row.error) for row in result.rows.collect()
    ) == Counter(expected)
    return result


@settings(database=None, deadline=None, max_examples=200)
@given(st.integers(0, 2**32), st.integers(1, 5), st.sampled_from([1, 1000, 10**7]))
def test_pruned_assignments_match_brute_force_as_centroids_move(
    seed, entries, magnitude
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-6, 7, (60, 2)) * magnitude
    bounds = np.zeros(60, BOUNDS_DTYPE)
    history = CodebookHistory(rng.integers(-6, 7, (1, 1, entries, 2)) * magnitude)
    for _ in range(8):
        history.assign(0, points, bounds)
        assert (
            bounds["entry"]
            == ((points[:, None] - history.current[0]) ** 2).sum(axis=2).argmin(axis=1)
        ).all()
        shifts = rng.integers(-1, 2, (1, entries, 2)) * rng.choice([1, magnitude])
        history = history.followed_by(history.current + shifts)


def test_oscillating_centroids_cause_no_rescans():
    initial_codebooks = np.array([[[0], [100]]])
    bounds = np.zeros(2, BOUNDS_DTYPE)
    history = CodebookHistory(initial_codebooks[None])
    rescans = []
    for step in range(1, 21):
        rescans.append(history.assign(0, np.array([[1], [99]]), bounds))
        history = history.followed_by(initial_codebooks + 40 * (step % 2))
    assert (
        rescans == [2] + [0] * 19
        and not bounds["upper_at"].any()
        and not bounds["lower_at"].any()
    )


def test_clustered_vectors_match_reference_with_few_rescans_and_exact_reconstruction_error(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(8, 12))[np.arange(400) % 8] + rng.normal(size=(400, 12)) * 0.2
    )
    result = assert_matches_reference(
        spark,
        [(n, vector, n % 3) for n, vector in enumerate(vectors.tolist())],
        parts=3,
        entries=8,
    )
    assert result.rescans[0] == 1200 and sum(result.rescans[1:]) < 1200
    for row in result.decode(result.rows).collect():
        assert (
            (np.floor(vectors[row.vec_id] * 4096) - np.array(row.embedding) * 4096) ** 2
        ).sum() == row.error
    assert result.decode(create_df(spark, [(None,)], "code binary")).collect() == [
        (None, None)
    ]


def test_handles_edge_case_vectors_ties_and_fewer_rows_than_centroids(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]
    rows = [(-i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [(7, [0.5, -1e-9, 3.0], None)] * 2 + [
        (7, [0.25], 1),
        (None, [-2.0, 2.0], 1),
        (3, [], 1),
        (4, [0.0], 1),
    ]
    assert assert_matches_reference(spark, rows, parts=2, steps=1).codebooks.shape == (
        2,
        6,
        2,
    )
    assert_matches_reference(spark, rows, parts=2, entries=2, steps=2, scale=2)


def test_handles_null_and_empty_vectors_and_rejects_out_of_range_values(spark):
    result = compress_vectors(create_df(spark, [(1, None, 1)], SCHEMA), steps=1)
    assert (
        result.rows.collect() == []
        and result.codebooks_sha256() == sha256().hexdigest()
    )
    assert_matches_reference(spark, [(1, [], 1)], steps=1)
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(create_df(spark, [(1, [1.0, -1e300], 1)], SCHEMA))


def test_query_matches_reference_codes_and_per_label_error(spark, sample_dir, tmp_path):
    table = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    rows = [
        (row["vec_id"], row["embedding"], row["label"] or None)
        for row in table.to_pylist()
    ]
    pq.write_table(
        create_arrow_table(SCHEMA.replace("double", "float"), rows),
        tmp_path / "embeddings.parquet",
    )
    encoded_rows, codebooks = reference_codes(rows)
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode()).hexdigest()
    error_by_label = {
        label: sum(row[3] for row in encoded_rows if row[1] == label)
        for _, label, *_ in encoded_rows
    }
    expected = [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in encoded_rows
    ]
    assert sorted(queries.vector_codes(spark, str(tmp_path)).collect()) == expected

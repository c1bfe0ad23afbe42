from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import projection_passes, vector_clumps
from footfall.llm.embedding_dedup import near_duplicate_vectors
from footfall.llm.projection_passes import drop_lonely
from tests.llm.corpus import create_df, min_component_ids, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_links_match_brute_force_when_cluster_exceeds_window_and_tile(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(300, 24))
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(1, 300, 400)])
    vectors = centroids[cluster_ids] + rng.normal(size=(600, 24)) * rng.choice(
        [0, 0.05, 0.15], (600, 1)
    )
    labels = rng.choice([0, 0, 0, 1], 600)
    ids = rng.permutation(600).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)

    vectors_df = create_df(spark, zip(ids, vectors.tolist(), labels.tolist()), SCHEMA)
    actual = near_duplicate_vectors(
        vectors_df, recall=1 - 1e-7, window=4, tile_rows=64
    ).collect()
    component_ids = min_component_ids(ids, zip(*np.nonzero(adjacency)))
    expected = [
        (i, count - 1, min_id, i == min_id)
        for i, count, min_id in zip(ids, adjacency.sum(axis=1), component_ids)
    ]
    assert sorted(actual) == sorted(expected)


def test_meets_target_recall_at_threshold_and_rejects_pairs_below_it(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_idx in range(1000):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.9801 if pair_idx < 700 else 0.9799
        neighbour = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_idx, base.tolist(), 0),
            (2 * pair_idx + 1, neighbour.tolist(), 0),
        ]
    degrees = [
        row.n_links
        for row in near_duplicate_vectors(create_df(spark, rows, SCHEMA))
        .orderBy("vec_id")
        .collect()
    ]
    assert np.mean(degrees[:1400]) >= 0.97 and max(degrees) == 1
    assert not any(degrees[1400:])


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def measure_degrees_and_replication(spark, vectors):
    """Return each vector's degree and the average number of times a vector is replicated to a tile."""
    vectors_df = create_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    spy = mock.Mock(wraps=vector_clumps.map_groups)
    passes_patch, clumps_patch = (
        mock.patch.object(module, "map_groups", spy)
        for module in (projection_passes, vector_clumps)
    )
    with passes_patch, clumps_patch:
        results = sorted(near_duplicate_vectors(vectors_df).collect())
    return np.array([row.n_links for row in results]), sum(
        call.args[0].count() for call in spy.call_args_list
    ) / len(results)


def test_counts_dense_cluster_links_without_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=64) + rng.normal(size=(8000, 64)) * 0.05
    degrees, replication = measure_degrees_and_replication(
        spark, np.vstack([cluster, rng.normal(size=(4000, 64))])
    )
    assert degrees.tolist() == [7999] * 8000 + [0] * 4000 and replication < 2


def test_correlated_vectors_keep_high_recall_and_low_replication(spark):
    rng = np.random.default_rng(4)
    unit_vectors = l2_normalize(
        np.sqrt(0.8) * l2_normalize(np.ones(64))
        + np.sqrt(0.2) * l2_normalize(rng.normal(size=(10_000, 64)))
    )
    orthogonal = rng.normal(size=(500, 64))
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors[:500]
        * (orthogonal * unit_vectors[:500]).sum(axis=1, keepdims=True)
    )
    degrees, replication = measure_degrees_and_replication(
        spark,
        np.vstack(
            [
                unit_vectors,
                0.9801 * unit_vectors[:500] + np.sqrt(1 - 0.9801**2) * orthogonal,
            ]
        ),
    )
    assert (
        degrees[:500].mean() >= 0.97
        and not degrees[500:10_000].any()
        and replication < 5
    )


@pytest.mark.parametrize(
    "batch_rows, shuffled", [(400, False), (37, False), (2, False), (400, True)]
)
def test_prefilter_keeps_rows_with_similar_neighbour_outside_their_cluster(
    batch_rows, shuffled
):
    rng = np.random.default_rng(2)
    window = 4
    indices = np.arange(400)
    keys = np.sort(rng.integers(0, 1 << 20, (4, 100)), axis=1).ravel()
    group_ids = indices // 100
    cluster_ids = rng.integers(0, 3, 400)
    columns = {
        "point": indices,
        "pass_no": group_ids // 2,
        "space": group_ids % 2,
        "seq": indices % 100 + 1,
        "key": keys,
    }
    constant_columns = {
        "group_rows": np.full(400, 100),
        "tolerance": np.full(400, 3),
        "signs": np.zeros(400, int),
    }
    table = pa.table(
        {
            **columns,
            **constant_columns,
            "clump": pa.array(cluster_ids, mask=cluster_ids == 0),
        }
    )
    batches = table.take(rng.permutation(400) if shuffled else indices).to_batches(
        batch_rows
    )
    candidate_ids = {
        point
        for columns in drop_lonely(batches, window)
        for point in columns[0].to_pylist()
    }

    comparable = (
        (group_ids[:, None] == group_ids)
        & (indices[:, None] != indices)
        & ((cluster_ids[:, None] != cluster_ids) | (cluster_ids == 0))
    )
    similar = (
        comparable
        & (abs(indices[:, None] - indices) <= window)
        & (np.bitwise_count(keys[:, None] ^ keys) <= 3)
    )
    assert similar.any() and candidate_ids >= set(indices[similar.any(axis=1)])
    if batch_rows == 400 and not shuffled:
        assert len(candidate_ids) == similar.any(axis=1).sum()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    unmatched_rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0], 2),
        (203, [1.0, 2.0, 0.0], 1),
    ]
    duplicate_rows = [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (None, [1e200, 2e200], 1),
        (9, [1e-200, 2e-200], 1),
    ]
    actual = near_duplicate_vectors(
        with_clashing_columns(
            create_df(spark, unmatched_rows + duplicate_rows, SCHEMA), "point", "kept"
        )
    ).collect()
    expected = [(5, 3, 5, True), (5, 3, 5, True), (None, 3, 5, False), (9, 3, 5, False)]
    assert Counter(map(tuple, actual)) == Counter(
        expected + [(i, 0, i, True) for i, *_ in unmatched_rows]
    )


def test_empty_input_returns_no_rows_and_invalid_recall_raises(spark):
    assert near_duplicate_vectors(create_df(spark, [], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        near_duplicate_vectors(create_df(spark, [], SCHEMA), recall=1)

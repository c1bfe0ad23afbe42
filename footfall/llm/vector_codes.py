"""Product quantisation of vectors to one byte per subvector, with codebooks trained on all rows.

Codebooks are trained with Lloyd's algorithm in integer arithmetic, so they do not depend on how the rows are
partitioned. Most distance computations are skipped (Newling and Fleuret, 2016). Each subvector keeps an upper
bound on the distance to its assigned centroid and a lower bound on the distance to any other, each tagged with
the iteration that computed it. All previous codebooks are retained, so a bound is relaxed by the centroid's net
displacement since that iteration. This is at most the sum of the per-iteration displacements, and far less for
a centroid that oscillates. Only subvectors whose bounds overlap are rescanned against the full codebook.

Each iteration reads and rewrites the stored vectors and bounds. Vectors are never shuffled: each task emits
one codebook-sized partial aggregate of the subvectors whose assignment changed.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    forall,
    greatest,
    posexplode,
    struct,
)

from footfall.llm.arrays import flat, pack_binary
from footfall.llm.tasks import (
    with_computed_columns,
    map_batches,
    slice_batches,
    store,
    unpack_row,
)
from footfall.plans.workspace import release

# Per-subvector state: the assigned centroid, both distance bounds, and the iteration that computed each bound.
BOUNDS_DTYPE = np.dtype(
    [
        ("entry", "u1"),
        ("upper", "<f4"),
        ("upper_at", "u1"),
        ("lower", "<f4"),
        ("lower_at", "u1"),
    ]
)

_SLICE_COMPONENTS = 1 << 19


@dataclass(frozen=True)
class CompressedVectors:
    """The result of `compress_vectors`.

    `codebooks` is an integer array indexed by subspace, centroid and dimension, in units of 1 / `scale`.
    `rescans` holds the number of subvectors that needed a full codebook scan in each assignment pass.
    """

    rows: DataFrame
    codebooks: np.ndarray
    scale: int
    rescans: list[int]

    def codebooks_sha256(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components, for checking that codes are compatible."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add the `embedding` reconstructed from each `code`. A null code decodes to null."""
        codebooks = self.codebooks / self.scale
        parts, _, subvector_dim = codebooks.shape

        def decode_batch(codes: pa.Array) -> list:
            centroid_ids, offsets = flat(codes)
            values = codebooks[
                np.arange(len(centroid_ids)) % parts, centroid_ids
            ].ravel()
            return [
                pa.ListArray.from_arrays(
                    offsets * subvector_dim,
                    values,
                    mask=pa.array(np.diff(offsets) == 0),
                )
            ]

        return with_computed_columns(
            encoded_df, decode_batch, "embedding array<double>", source="code"
        )


class CodebookHistory:
    """All codebooks so far, indexed by iteration, subspace, centroid and dimension. The last iteration is current."""

    def __init__(self, steps: np.ndarray):
        self.steps = steps
        self.now = len(steps) - 1
        self.current = steps[-1]
        # Per iteration, subspace and centroid: its net displacement since then, and the maximum over other centroids.
        self.moved = np.linalg.norm(steps - self.current, axis=3)
        top_two = np.sort(np.pad(self.moved, [(0, 0), (0, 0), (2, 0)]), axis=2)[
            ..., -2:
        ]
        self.others_moved = np.where(
            self.moved == top_two[..., 1:], top_two[..., :1], top_two[..., 1:]
        )

    def followed_by(self, codebooks: np.ndarray) -> "CodebookHistory":
        """Return a new history with `codebooks` appended as the next iteration."""
        return CodebookHistory(np.concatenate([self.steps, codebooks[None]]))

    def assign(self, subspace: int, points: np.ndarray, bounds: np.ndarray) -> int:
        """Assign one subspace's `points` to their nearest centroids and return the number rescanned.

        Updates `bounds` in place. The rescan is skipped only if the assigned centroid is strictly nearer
        than all others, so ties are always rescanned.
        """
        codebook = self.current[subspace]
        lower = (
            bounds["lower"]
            - self.others_moved[bounds["lower_at"], subspace, bounds["entry"]]
        )
        candidates = np.flatnonzero(
            bounds["upper"] + self.moved[bounds["upper_at"], subspace, bounds["entry"]]
            >= lower
        )

        bounds["upper"][candidates] = _directed_sqrt(
            _squared_norms(points[candidates] - codebook[bounds["entry"][candidates]]),
            np.inf,
        )
        bounds["upper_at"][candidates] = self.now
        candidates = candidates[bounds["upper"][candidates] >= lower[candidates]]

        distances = (
            _squared_norms(points[candidates])[:, None]
            - 2 * points[candidates] @ codebook.T
            + _squared_norms(codebook)
        )
        nearest, second_nearest = np.partition(
            np.column_stack([distances, np.full(len(candidates), np.inf)]), 1
        )[:, :2].T
        bounds["entry"][candidates] = distances.argmin(axis=1)
        bounds["upper"][candidates], bounds["lower"][candidates] = _directed_sqrt(
            nearest, np.inf
        ), _directed_sqrt(second_nearest, 0)
        bounds["lower_at"][candidates] = self.now
        return len(candidates)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    steps: int = 6,
    scale: int = 4096,
) -> CompressedVectors:
    """Replace each row's `embedding` with a binary `code` of `parts` centroid indices and its squared `error`.

    Each component x is quantised to floor(`scale` * x). Each subspace's codebook is initialised from the
    `entries` rows with the smallest `vec_id`, or from all rows if there are fewer; null ids sort last, and ties
    are broken by vector. Each of the `steps` iterations assigns every subvector to its nearest centroid (lowest
    index on ties), then moves every non-empty cluster's centroid to the floor of its mean. A final assignment
    pass produces the codes.

    Rows whose vector is null or has a null or non-finite component are dropped. The rest are zero-padded to a
    common length divisible by `parts`, so an empty vector becomes all zeros. Rows are not deduplicated.
    Other columns are preserved unless their names collide with the new ones. Empty input gives empty output
    and empty codebooks. A `scale` at which the error could overflow 64 bits is rejected before training.
    """
    if parts < 1 or scale < 1 or not 1 <= entries <= 256 or not 0 <= steps <= 255:
        raise ValueError(
            "parts and scale must be at least 1, entries from 1 to 256, and steps from 0 to 255"
        )
    rows = vectors.select(
        struct("*").alias("row"), col("embedding").cast("array<double>").alias("vector")
    )
    rows = rows.filter(forall("vector", _is_finite)).withColumn(
        "row", col("row").dropFields("embedding")
    )
    history = CodebookHistory(_init_codebooks(rows, parts, entries, scale)[None])

    # Per centroid: the component sums of its subvectors, then their count. Python integers avoid overflow.
    totals = _append_count(history.current).astype(object) * 0
    rescans = []
    state = rows
    for step in range(steps + 1):
        payload_ddl = (
            "code binary, error long"
            if step == steps
            else "vector array<int>, bounds binary"
        )
        schema = f"{rows.select('row').schema.toNullable().toDDL()}, {payload_ddl}, tally array<long>"
        reassign = partial(_reassign, history=history, scale=scale, last=step == steps)
        previous_state = state
        state = store(map_batches(state.drop("tally"), reassign, schema))
        if step:
            release(previous_state)
        *deltas, rescan_count = _sum_assignment_stats(state, totals.size + 1)
        rescans.append(rescan_count)
        if step < steps:
            totals += np.array(deltas, object).reshape(totals.shape)
            sums, counts = totals[..., :-1], totals[..., -1:]
            means = (sums // np.maximum(counts, 1)).astype(np.int64)
            history = history.followed_by(np.where(counts > 0, means, history.current))
    encoded_df = unpack_row(state.filter(col("code").isNotNull()), "code", "error")
    return CompressedVectors(encoded_df, history.current, scale, rescans)


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def _init_codebooks(
    rows: DataFrame, parts: int, entries: int, scale: int
) -> np.ndarray:
    row_max_abs = greatest(array_max("vector"), -array_min("vector"))
    max_length, max_abs = rows.agg(F.max(F.size("vector")), F.max(row_max_abs)).first()
    subvector_dim = math.ceil((max_length or 0) / parts)
    if max_abs and 2 * (max_abs * scale + 1) >= math.sqrt(2**63 / max_length):
        raise ValueError(
            f"a component of {max_abs:g} is too large for a scale of {scale}"
        )
    seed_rows = (
        rows.orderBy(col("row.vec_id").asc_nulls_last(), "vector")
        .limit(entries)
        .select("vector")
        .toArrow()
    )
    return _points(seed_rows["vector"], parts, subvector_dim, scale).transpose(1, 0, 2)


def _sum_assignment_stats(state: DataFrame, size: int) -> list[int]:
    terms = state.select(posexplode("tally").alias("place", "term"))
    sums = dict(
        terms.groupBy("place").agg(F.sum(col("term").cast("decimal(28, 0)"))).collect()
    )
    return [int(sums.get(position, 0)) for position in range(size)]


def _reassign(
    batches: Iterable[pa.RecordBatch], history: CodebookHistory, scale: int, last: bool
) -> Iterator[list]:
    """Yield a task's rows after one assignment pass, followed by one row containing only `tally`.

    `tally` holds the deltas to each centroid's sums and count, followed by the number of rescans.
    """
    parts, _, subvector_dim = history.current.shape
    deltas = _append_count(history.current) * 0
    rescan_count = 0
    for batch in slice_batches(
        (batch.drop_null() for batch in batches), "vector", _SLICE_COMPONENTS
    ):
        points = _points(
            batch["vector"], parts, subvector_dim, 1 if history.now else scale
        )
        bounds = (
            flat(batch["bounds"], BOUNDS_DTYPE)[0].copy()
            if history.now
            else np.zeros(len(batch) * parts, BOUNDS_DTYPE)
        )
        bounds = bounds.reshape(-1, parts)
        previous_ids = bounds["entry"].copy()
        centroid_ids = bounds["entry"]
        rescan_count += sum(
            history.assign(subspace, points[:, subspace], bounds[:, subspace])
            for subspace in range(parts)
        )

        reassigned = np.nonzero((centroid_ids != previous_ids) | (history.now == 0))
        np.add.at(
            deltas,
            (reassigned[1], centroid_ids[reassigned]),
            _append_count(points[reassigned]),
        )
        if history.now:
            np.subtract.at(
                deltas,
                (reassigned[1], previous_ids[reassigned]),
                _append_count(points[reassigned]),
            )

        offsets = np.arange(len(batch) + 1) * parts
        if last:
            payload = pack_binary(centroid_ids.ravel(), offsets), _squared_norms(
                points - history.current[np.arange(parts), centroid_ids]
            ).sum(axis=1)
        else:
            payload = pa.ListArray.from_arrays(
                offsets * subvector_dim, points.ravel()
            ), pack_binary(bounds.ravel(), offsets)
        yield [batch["row"], *payload, [None] * len(batch)]
    yield [[None], [None], [None], [np.append(deltas, rescan_count)]]


def _points(
    vectors: pa.Array | pa.ChunkedArray, parts: int, subvector_dim: int, scale: int
) -> np.ndarray:
    """Quantise vectors into a zero-padded integer array indexed by row, subspace and dimension."""
    points = np.zeros((len(vectors), parts * subvector_dim), np.int64)
    has_value = (
        np.arange(parts * subvector_dim)
        < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    points[has_value] = np.floor(pc.list_flatten(vectors).to_numpy() * scale)
    return points.reshape(len(vectors), parts, subvector_dim)


def _append_count(points: np.ndarray) -> np.ndarray:
    return np.concatenate([points, np.ones((*points.shape[:-1], 1), np.int64)], axis=-1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _directed_sqrt(squares: np.ndarray, direction: float) -> np.ndarray:
    """Return float32 square roots, rounded towards `direction` so that bounds stay conservative."""
    return np.nextafter(np.sqrt(squares).astype(np.float32), np.float32(direction))

"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering based on it.

Sets are compared in bounded-size tiles, each covering one band of set sizes. Within a tile, a bitmap
filter gives an upper bound on each pair's overlap (Sandes, Teodoro and Melo, 2017). Only the pairs that
pass are verified by intersecting their sorted shingles.

Tiling the whole corpus would be quadratic, so tiles are built within candidate neighbourhoods that
preserve every match. With shingles ordered by ascending frequency, two similar sets must share a shingle
in their prefixes (prefix filtering). Each prefix shingle is assigned an anchor, chosen from the sets whose
prefix contains it, and an anchor's neighbourhood is all sets with a prefix shingle assigned to it.
Boilerplate sorts last and so generates no candidates; a text whose prefix shingles are all unique belongs
to no neighbourhood.

The overlap of two sets is limited to the shingles from their first common one onwards, so its position bounds
the size of a matching set (positional filtering; Xiao, Wang, Lin and Yu, 2008). At an 80% threshold, a set is a
*host*, meaning it can be the smaller of a pair, only for the first ninth of its shingles. For the rest of its
20% prefix it is a *guest*, and is compared only with hosts. Pages that mostly share a template but fall below
the threshold therefore have no host and are pruned before tiling.

Clustering needs only enough edges to connect each component. A neighbourhood too large for one tile is
therefore first compared in adjacent chunks. Sets connected by that pass are not compared again, so the cost
of a very large near-duplicate cluster is linear in its size rather than quadratic.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from footfall.llm import count_min
from footfall.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from footfall.llm.components import connected_components
from footfall.llm.count_min import BLOCK_BYTES, HashPartitionedCorpus
from footfall.llm.tasks import MAX_ID, map_batches, store, sanitized_text
from footfall.llm.words import ASCII_LOWER_TABLE, KarpRabin, Words
from footfall.plans.joins import skew_aware_join, get_shuffle_partitions
from footfall.plans.workspace import release

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 1 << 19

# Per-set overhead, in shingles, which limits the number of small sets in a tile.
_SET_WEIGHT = 128
_BITS_PER_SHINGLE = 4
_CELL = ["anchor", "band"]
_TILE = [*_CELL, "low", "high"]
# Roles of the sets in a cell, ordered so that each role's candidate chunks form a contiguous range.
_OPEN_GUEST, _OPEN_HOST, _CORE_HOST, _CORE_GUEST = _ROLES = range(4)


class JaccardJoin:
    """Finds documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Each text is represented by its distinct n-grams of `shingle_words` words, compared by 64-bit hash. Words are
    split on ASCII whitespace, with A-Z lowercased. A shorter text is a single shingle; long texts are not truncated.
    A null or blank text has an empty set and matches nothing. Rows with null or duplicate ids are treated as
    ordinary documents, and columns other than `doc_id` and `text` are ignored. Empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        block_bytes: int = BLOCK_BYTES,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )
        self._percent = percent
        self._tile_shingles = tile_shingles
        corpus = HashPartitionedCorpus(docs, block_bytes)
        estimates = count_min.estimate_key_counts(
            corpus, lambda block: shingle_sets(block["text"], shingle_words)[0]
        )
        build_records = partial(
            _build_set_records,
            shingle_words=shingle_words,
            percent=percent,
            shards=corpus.count,
        )
        schema = "doc_id long, text_hash long, n_shingles long, set_id binary, leading array<long>, shingles binary"
        records_df = store(corpus.map_with(estimates, build_records, schema))
        self._members = store(records_df.drop("leading", "shingles"))
        candidates_df = records_df.filter(col("shingles").isNotNull()).drop(
            "doc_id", "text_hash"
        )
        self._sets = store(candidates_df.dropDuplicates(["set_id"]))
        release(records_df)

    def members(self) -> DataFrame:
        """Return `(doc_id, n_shingles, set_id)` per row. Identical sets share a `set_id`; it is null for empty sets."""
        return self._members.select("doc_id", "n_shingles", "set_id")

    def pairs(self) -> DataFrame:
        """Return one `(set_id_a, set_id_b, n_shared, n_union)` row per matching pair of distinct sets."""
        return self._compare(
            self._chunks(self._cells(), _join_role()),
            _candidate_chunks(),
            spanning=False,
        ).distinct()

    def groups(self) -> DataFrame:
        """Return `(doc_id, n_shingles, component_id)` per row, labelled with the minimum id in its connected component.

        `component_id` is null only if every id in the component is null.
        """
        return self._grouped().select("doc_id", "n_shingles", "component_id")

    def keepers(self) -> DataFrame:
        """Return the `row_key` of the first document in each cluster."""
        return self._grouped().select(col("first").alias("row_key")).distinct()

    def _grouped(self) -> DataFrame:
        components_df = self._components().toDF("set_id", "component")
        members_df = self._members.withColumn("first", _row_key(col("text_hash")))
        labelled_df = skew_aware_join(
            members_df.filter(col("set_id").isNotNull()),
            components_df,
            ["set_id"],
            "left",
        )
        labelled_df = labelled_df.withColumn(
            "component", coalesce("component", "set_id")
        )
        min_keys_df = labelled_df.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), F.min("first").alias("first")
        )
        blank_docs_df = members_df.filter(col("set_id").isNull()).withColumn(
            "component_id", col("doc_id")
        )
        return (
            skew_aware_join(labelled_df.drop("first"), min_keys_df, ["component"])
            .drop("component")
            .unionByName(blank_docs_df)
        )

    def _components(self) -> DataFrame:
        def find_edges(chunks_df: DataFrame, other_chunks: Column) -> DataFrame:
            return self._compare(chunks_df, other_chunks, spanning=True).select(
                "set_id_a", "set_id_b"
            )

        chunks_df = store(self._chunks(self._cells(), lit(_OPEN_HOST)))
        components_df = connected_components(find_edges(chunks_df, _adjacent_chunks()))
        pending_df = chunks_df.filter(col("chunks") > 2).select(
            *_CELL, "set_id", "n_shingles", "at_home", "is_host"
        )
        if pending_df.isEmpty():
            return components_df

        labelled_df = store(
            skew_aware_join(
                pending_df,
                components_df.toDF("set_id", "component"),
                ["set_id"],
                "left",
            )
        )
        cores_df = labelled_df.groupBy(*_CELL, "component").agg(
            count("component").alias("sets")
        )
        cores_df = cores_df.groupBy(*_CELL).agg(
            F.max(struct("sets", "component"))["component"].alias("core")
        )
        cells_df = skew_aware_join(labelled_df, cores_df, _CELL).withColumn(
            "in_core", expr("(component = core) IS TRUE")
        )
        return connected_components(
            components_df.union(
                find_edges(
                    self._chunks(store(cells_df), _join_role()), _candidate_chunks()
                )
            )
        )

    def _cells(self) -> DataFrame:
        """Return `(anchor, band, set_id, n_shingles, is_host, at_home, in_core)`: sets by neighbourhood and size band.

        Matching sets fall in the same or adjacent bands, so each host is also replicated to the next band up.
        A shingle's anchor is its set with the most prefix shingles, so near-duplicates usually share an anchor.
        """
        size = col("n_shingles")
        max_size = col("reach")
        percent = self._percent
        anchor_priority = shiftleft(
            F.size("leading").cast("long"), 32
        ) + shiftrightunsigned(xxhash64("set_id"), 32)
        max_overlap = expr(
            f"n_shingles - n_shingles * {100 - percent} div 100 - 1 + size(leading)"
        )
        prefixes_df = self._sets.withColumns(
            {"claim": anchor_priority, "shareable": max_overlap}
        ).select(
            "set_id",
            size,
            "claim",
            "shareable",
            posexplode("leading").alias("place", "shingle"),
        )
        # Positional filter: the maximum size of a matching set, if this is the first shingle the two share.
        prefixes_df = prefixes_df.withColumn(
            "reach",
            expr(f"(shareable - place) * {100 + percent} div {percent} - n_shingles"),
        )
        anchors_df = prefixes_df.groupBy("shingle").agg(
            F.max("claim").alias("anchor"),
            count("*").alias("holders"),
            F.min(when(max_size >= size, size)).alias("smallest_host"),
            F.max(when(max_size >= size, max_size)).alias("hosts_reach"),
        )
        candidates_df = skew_aware_join(
            prefixes_df,
            anchors_df.filter("holders > 1 AND smallest_host IS NOT NULL"),
            ["shingle"],
        )
        candidates_df = candidates_df.filter(
            (max_size >= col("smallest_host")) & (size <= col("hosts_reach"))
        )
        cells_df = candidates_df.groupBy("anchor", "set_id", size).agg(
            bool_or(max_size >= size).alias("is_host")
        )
        size_band = floor(log(100 / percent + 1e-6, size))
        cells_df = cells_df.withColumn(
            "band", explode(sequence(size_band, size_band + col("is_host").cast("int")))
        )
        return store(
            cells_df.withColumns(
                {"at_home": col("band") == size_band, "in_core": lit(False)}
            )
        )

    def _chunks(self, cells_df: DataFrame, role: Column) -> DataFrame:
        """Hash each set into one `chunk` of its cell's `chunks`. `starts` holds the first chunk index of each `role`."""

        def count_chunks(condition: Column) -> Column:
            weight = F.sum(when(condition, col("n_shingles") + _SET_WEIGHT))
            return least(ceil(weight / self._tile_shingles), count_if(condition))

        role_offsets = list(
            accumulate(
                (count_chunks(role == role_id) for role_id in _ROLES), initial=lit(0)
            )
        )
        needs_comparison = (
            bool_or("at_home")
            & bool_or("is_host")
            & ~bool_and("in_core")
            & (count("*") > 1)
        )
        cell_stats_df = cells_df.groupBy(*_CELL).agg(
            array(role_offsets).alias("starts"),
            role_offsets[-1].alias("chunks"),
            needs_comparison.alias("needed"),
        )
        start = get("starts", role)
        end = get("starts", role + 1)
        chunk = start + pmod(xxhash64("set_id"), end - start)
        return skew_aware_join(
            cells_df, cell_stats_df.filter("needed"), _CELL
        ).withColumn("chunk", chunk)

    def _compare(
        self, chunks_df: DataFrame, other_chunks: Column, spanning: bool
    ) -> DataFrame:
        """Pair each chunk with each of `other_chunks` to form tiles (`low <= high`), and find the matches in them."""
        chunk_pair = least("chunk", "other").alias("low"), greatest(
            "chunk", "other"
        ).alias("high")
        tiles_df = chunks_df.withColumn("other", explode(other_chunks)).select(
            *_CELL, *chunk_pair, "chunk", "set_id"
        )
        joined_df = tiles_df.join(self._sets.select("set_id", "shingles"), "set_id")
        sorted_df = joined_df.repartition(
            get_shuffle_partitions(tiles_df), *_TILE
        ).sortWithinPartitions(*_TILE, "chunk", "set_id")
        compare = partial(_compare_tiles, percent=self._percent, spanning=spanning)
        return map_batches(
            sorted_df,
            compare,
            "set_id_a binary, set_id_b binary, n_shared long, n_union long",
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest id in each `JaccardJoin` cluster.

    Null ids sort last, ties are broken by text hash, and only one of any duplicate rows is kept. Each document
    without words forms its own cluster.
    """
    retained_keys_df = JaccardJoin(docs, shingle_words, percent, block_bytes).keepers()
    keyed_df = docs.select(
        _row_key(xxhash64(sanitized_text())).alias("row_key"), struct("*").alias("row")
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(tiebreaker))
    return (
        keyed_df.join(store(retained_keys_df), "row_key", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets."""
    words = Words(texts, ASCII_LOWER_TABLE)
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    lengths = np.repeat(np.minimum(words.counts, shingle_words), counts)
    shingles = KarpRabin(words.hashes).of(
        concat_ranges(words.offsets[:-1], counts), lengths
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, parent_indices(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build an XOR bitmap per set: a row of 64-bit words in which each shingle toggles the bit it hashes to.

    Shared shingles cancel out, so the Hamming distance is a lower bound on the size of the symmetric difference.
    """
    num_bits = 1 << max(6, (_BITS_PER_SHINGLE * max(map(len, sets)) - 1).bit_length())
    bucket_counts = (
        np.bincount(shingles.view(np.int64) & (num_bits - 1), minlength=num_bits)
        for shingles in sets
    )
    return np.stack(
        [np.packbits(counts.astype(np.uint8) & 1) for counts in bucket_counts]
    ).view(np.uint64)


def _adjacent_chunks() -> Column:
    return expr("sequence(greatest(chunk - 1, 0), least(chunk + 1, chunks - 1))")


def _join_role() -> Column:
    host_role = when(col("in_core"), _CORE_HOST)
    guest_role = when(col("in_core"), _CORE_GUEST)
    return when(col("is_host"), host_role.otherwise(_OPEN_HOST)).otherwise(
        guest_role.otherwise(_OPEN_GUEST)
    )


def _candidate_chunks() -> Column:
    """Return the cell's chunks to compare with, skipping guest-guest pairs and already connected core-core pairs."""
    role_offsets = col("starts")
    is_host = col("is_host")
    start = when(is_host, 0).otherwise(role_offsets[_OPEN_HOST])
    end = (
        when(col("in_core"), role_offsets[_CORE_HOST])
        .when(is_host, col("chunks"))
        .otherwise(role_offsets[_CORE_GUEST])
    )
    return when(start < end, sequence(start, end - 1))


def _row_key(text_hash: Column) -> Column:
    sort_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return struct(sort_id.alias("position"), text_hash.alias("text_hash"))


def _build_set_records(
    block: pa.Table, estimates: pa.Table, shingle_words: int, percent: int, shards: int
) -> list:
    """Build each text's set size and id, including its shingles only if a prefix shingle occurs elsewhere."""
    shingles, offsets = shingle_sets(block["text"], shingle_words)
    freq_levels = count_min.get_frequency_levels(shingles, estimates, shards)
    sizes = np.diff(offsets)
    singleton_counts = np.diff(lengths_to_offsets(freq_levels == 0)[offsets])
    prefix_lengths = sizes * (100 - percent) // 100 + 1
    sets = np.split(shingles, offsets[1:-1])
    set_ids = [
        xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
        for shingle_set in sets
    ]
    prefixes = [None] * len(sets)
    serialized_sets = [None] * len(sets)
    for row in np.flatnonzero((singleton_counts < prefix_lengths) & (sizes > 0)):
        freq_order = np.argsort(
            freq_levels[offsets[row] : offsets[row + 1]], kind="stable"
        )
        prefixes[row] = sets[row][
            freq_order[singleton_counts[row] : prefix_lengths[row]]
        ].view(np.int64)
        serialized_sets[row] = sets[row].tobytes()
    return [
        block["doc_id"].combine_chunks(),
        block["text_hash"].combine_chunks(),
        sizes,
        set_ids,
        prefixes,
        serialized_sets,
    ]


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], percent: int, spanning: bool
) -> Iterator[list]:
    rows = (row for batch in batches for row in batch.to_pylist())
    matches = []
    for (*_, low, high), tile in groupby(rows, itemgetter(*_TILE)):
        tile = list(tile)
        sets = [np.frombuffer(row["shingles"], np.uint64) for row in tile]
        split = None if low == high else sum(row["chunk"] == low for row in tile)
        for a, b, overlap in _find_tile_links(sets, split, percent, spanning):
            pair_ids = sorted([tile[a]["set_id"], tile[b]["set_id"]])
            matches.append((*pair_ids, overlap, len(sets[a]) + len(sets[b]) - overlap))
            if len(matches) == 10_000:
                yield list(zip(*matches))
                matches = []
    if matches:
        yield list(zip(*matches))


def _find_tile_links(
    sets: list[np.ndarray], split: int | None, percent: int, spanning: bool
) -> Iterator[tuple]:
    """Yield `(a, b, overlap)` for matching pairs in `sets`, restricted to pairs across `split` if it is given.

    With `spanning`, already connected sets are skipped, so n near-duplicates yield n - 1 edges.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = build_bitmaps(sets)
    component_ids = np.arange(len(sets))
    for a in range(len(sets) - 1 if split is None else split):
        start = a + 1 if split is None else split
        candidates = start + np.flatnonzero(component_ids[start:] != component_ids[a])
        size_sums = sizes[a] + sizes[candidates]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[a]).sum(
            axis=1, dtype=np.int64
        )
        max_overlaps = (
            size_sums
            - np.maximum(hamming_distances, np.abs(sizes[candidates] - sizes[a]))
        ) // 2
        for b in candidates[100 * max_overlaps >= percent * (size_sums - max_overlaps)]:
            if component_ids[b] == component_ids[a]:
                continue
            overlap = np.count_nonzero(
                sets[a].take(sets[a].searchsorted(sets[b]), mode="clip") == sets[b]
            )
            if 100 * overlap >= percent * (sizes[a] + sizes[b] - overlap):
                yield a, b, overlap
                if spanning:
                    component_ids[component_ids == component_ids[b]] = component_ids[a]

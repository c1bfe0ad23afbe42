"""Detect documents that contain benchmark items, even when their passages are reordered.

Documents and items are joined on seeds, which are hashed word n-grams. Every match that meets the minimum length
consists of shared seeds, so the document text never needs to be shuffled. Greedy string tiling (Wise, 1993)
then measures how much of the item the document covers.

A phrase shared by many items, such as a question template, is *boilerplate*. A document with only boilerplate
leaks no item but would join with all of them. Candidate pairs are therefore generated only from an item's
distinctive seeds. Its boilerplate is then looked up for those pairs and counts towards their coverage. Items with
identical words are grouped, and tiling results are cached so documents with the same shared seed pattern reuse them.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    rank,
    struct,
    when,
)

from footfall.llm.arrays import pack_binary
from footfall.llm.bloom import BloomFilter
from footfall.llm.tasks import (
    with_computed_columns,
    fingerprint,
    map_batches,
    slice_batches,
    store,
    sanitized_text,
)
from footfall.llm.words import KarpRabin, normalized_words
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import release

# (start in the item, start in the document, length), measured in words.
Tile = tuple[int, int, int]


@dataclass(frozen=True)
class TilingRule:
    """Thresholds for matching a document to a benchmark item, ignoring case and punctuation.

    Tiles of at least `min_match` words must cover `min_coverage` of the item's words. An n-gram of `min_match` words
    shared by at least `wording_items` distinct items is boilerplate. The document must contain one of the item's
    n-grams with the fewest boilerplate words, or one of its rarest n-grams if the item is all boilerplate.

    An item shorter than `min_match` must appear in full. It can match anywhere if it has at least `min_quote` words.
    Otherwise it must be the entire document, since an answer such as "yes" appears in most texts.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    wording_items: int = 5
    min_quote: int = 3

    def __post_init__(self):
        if (
            min(self.min_match, self.min_quote, self.wording_items - 1) < 1
            or not 0 < self.min_coverage <= 1
        ):
            raise ValueError(
                "lengths must be at least 1, wording_items at least 2, and min_coverage in (0, 1]"
            )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: TilingRule = TilingRule()
) -> DataFrame:
    """Return `(doc_id, contaminated, n_items, item_id, coverage, tiles)` for each row of `docs`.

    `n_items` counts the `(item_id, text)` benchmark items that match the document under `rule`. The remaining
    columns describe the item with the highest coverage, with ties broken by smallest id. If nothing matches,
    `item_id` and `tiles` are null and `coverage` is 0.

    Documents and items with null text or no words never match, and long texts are processed in full. Items with
    identical text count once. The result depends only on the text, so null ids and duplicate rows are handled
    normally. Other columns are ignored. Empty `docs` gives empty output, and an empty `benchmark` gives no matches.
    """
    matches = benchmark_matches(docs, benchmark, rule)
    best_match = F.min(
        struct(
            -col("coverage"), col("item_id").isNull(), "item_id", "coverage", "tiles"
        )
    )
    match_summary = matches.groupBy("text_key").agg(
        F.sum("n_items").alias("n_items"), best_match.alias("best")
    )
    keyed_docs = docs.select("doc_id", fingerprint(sanitized_text()).alias("text_key"))
    return keyed_docs.join(store(match_summary), "text_key", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: TilingRule = TilingRule()
) -> DataFrame:
    """Return the rows that `flag_contaminated` would not flag, with all columns unchanged."""
    contaminated_keys = store(
        benchmark_matches(docs, benchmark, rule).select("text_key").distinct()
    )
    keyed_docs = docs.select(
        fingerprint(sanitized_text()).alias("text_key"), struct("*").alias("row")
    )
    return keyed_docs.join(contaminated_keys, "text_key", "left_anti").select("row.*")


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: TilingRule = TilingRule()
) -> DataFrame:
    """Return `(text_key, item_id, n_items, coverage, tiles)` per distinct text fingerprint and matching item group.

    Each group contains `n_items` items with identical words and is identified by its smallest item id.
    """
    items = _group_identical_items(benchmark)
    seeds = _extract_item_seeds(items, rule)
    item_size = col("size")
    quote_lengths = (
        items.filter(item_size.between(rule.min_quote, rule.min_match - 1))
        .agg(collect_set(item_size))
        .first()[0]
    )

    texts = docs.select(
        fingerprint(sanitized_text()).alias("text_key"), sanitized_text()
    )
    hits = _extract_seeds(
        texts, [rule.min_match, *quote_lengths], BloomFilter(seeds, col("seed"))
    )
    matched_seeds = _shared_seeds(
        store(hits.toDF("text_key", "text_at", "seed").distinct()), seeds
    )
    matched_seeds = matched_seeds.groupBy("text_key", "item_key").agg(
        collect_list(array("item_at", "text_at")).alias("seeds")
    )
    # Prune pairs that cannot reach min_coverage: a tile of n words contains at least n / min_match seeds.
    candidates = skew_aware_join(matched_seeds, items.drop("text"), ["item_key"])
    candidates = candidates.filter(
        F.size("seeds") * lit(float(rule.min_match)) / item_size >= rule.min_coverage
    )
    tiles_type = "array<struct<item_start: long, text_start: long, length: long>>"
    schema = f"text_key binary, item_id long, n_items long, coverage double, tiles {tiles_type}"
    tiled = map_batches(
        candidates, partial(_tile_pairs, min_match=rule.min_match), schema
    )
    return tiled.filter(col("coverage") >= rule.min_coverage)


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Tile two sequences of word hashes by repeatedly marking their longest common unmarked n-gram.

    Ties are broken by earliest position in the item, then in the text. The longest length is found by binary search
    using the rolling Karp-Rabin hashes of all unmarked n-grams of a given length, so repetitive texts are no slower.
    """
    item_seq = _TilingSequence(item)
    text_seq = _TilingSequence(text)
    tiles, max_length = [], min(len(item), len(text))
    while True:
        length, probe_length = min_match - 1, max_length
        while length < max_length:
            if np.isin(
                item_seq.runs(probe_length)[1], text_seq.runs(probe_length)[1]
            ).any():
                length = probe_length
            else:
                max_length = probe_length - 1
            probe_length = (length + max_length + 1) // 2
        if length < min_match:
            return tiles

        starts_by_hash = defaultdict(deque)
        for start, ngram_hash in zip(*text_seq.runs(length)):
            starts_by_hash[ngram_hash].append(start)
        for start, ngram_hash in zip(*item_seq.runs(length)):
            while starts_by_hash[ngram_hash] and item_seq.is_free(start, length):
                text_start = starts_by_hash[ngram_hash].popleft()
                if text_seq.is_free(text_start, length) and np.array_equal(
                    item[start:][:length], text[text_start:][:length]
                ):
                    item_seq.marked[start : start + length] = text_seq.marked[
                        text_start : text_start + length
                    ] = True
                    tiles.append((int(start), int(text_start), length))
        max_length = min(length - 1, int(np.count_nonzero(~item_seq.marked)))


class _TilingSequence:
    """A word sequence that tracks which positions are already covered by tiles."""

    def __init__(self, words: np.ndarray):
        self.marked = np.zeros(len(words), bool)
        self._hashes = KarpRabin(words)

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all unmarked n-grams of `length` words."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
        return starts, self._hashes.of(starts, length)


def _hash_words(texts: pa.Array) -> list:
    words = normalized_words(texts)
    return [pack_binary(words.hashes, words.offsets), words.counts]


def _group_identical_items(benchmark: DataFrame) -> DataFrame:
    """Return `(item_key, words, size, item_id, n_items, text)` for each distinct word sequence."""
    items = benchmark.groupBy(sanitized_text()).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    groups = with_computed_columns(
        items, _hash_words, "words binary, size long"
    ).groupBy("words", "size")
    groups = groups.agg(
        F.min("item_id").alias("item_id"),
        count("*").alias("n_items"),
        F.min("text").alias("text"),
    )
    return store(groups.withColumn("item_key", fingerprint("words")))


def _extract_seeds(
    keyed_texts: DataFrame, ngram_sizes: list[int], bloom_filter: BloomFilter | None
) -> DataFrame:
    """Extract `(key, at, seed)` rows from `(key, text)`, applying the Bloom filter if one is given.

    Seeds are all n-grams of each size in `ngram_sizes`. A text shorter than the smallest size becomes a single seed.
    """
    broadcast_filter = keyed_texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def generate_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            words = normalized_words(batch["text"])
            hashes = KarpRabin(words.hashes)
            short_rows = np.flatnonzero(
                (words.counts > 0) & (words.counts < min(ngram_sizes))
            )
            ngrams = [(words.windows(size)[0], size) for size in ngram_sizes]
            for starts, lengths in [
                *ngrams,
                (words.offsets[short_rows], words.counts[short_rows]),
            ]:
                seeds = hashes.of(starts, lengths).view(np.int64)
                if broadcast_filter.value:
                    passed = broadcast_filter.value.passing(seeds)
                    starts, seeds = starts[passed], seeds[passed]
                row_indices = words.offsets.searchsorted(starts, "right") - 1
                yield [
                    batch.column(0).take(row_indices),
                    starts - words.offsets[row_indices],
                    seeds,
                ]

    return map_batches(keyed_texts, generate_seeds, "key binary, at long, seed long")


def _extract_item_seeds(items: DataFrame, rule: TilingRule) -> DataFrame:
    """Return `(seed, item_key, item_at, is_own)` for each item's seeds.

    `is_own` flags the item's most distinctive seeds, ranked by fewest boilerplate words and then by rarity.
    """
    seed_positions = _extract_seeds(
        items.select("item_key", "text"), [rule.min_match], None
    )
    seed_positions = store(seed_positions.toDF("item_key", "item_at", "seed"))
    item_counts = seed_positions.groupBy("seed").agg(
        count_distinct("item_key").alias("holders")
    )
    annotated = skew_aware_join(
        seed_positions,
        item_counts.filter(col("holders") >= rule.wording_items),
        ["seed"],
        "left",
    )

    position = col("item_at")
    item_window = Window.partitionBy("item_key")
    boilerplate_position = when(col("holders").isNotNull(), position)
    distinctive_start = greatest(
        position,
        F.max(boilerplate_position).over(item_window.orderBy(position))
        + rule.min_match,
    )
    distinctive_end = least(
        position + rule.min_match,
        F.min(boilerplate_position).over(item_window.orderBy(position.desc())),
    )
    annotated = annotated.withColumn(
        "own_words", greatest(distinctive_end - distinctive_start, lit(0))
    )
    ranked = annotated.withColumn(
        "is_own", rank().over(item_window.orderBy(desc("own_words"), "holders")) == 1
    )
    by_seed = ranked.groupBy("seed", "item_key")
    seeds = store(
        by_seed.agg(F.min(position).alias("item_at"), bool_or("is_own").alias("is_own"))
    )
    release(seed_positions)
    return seeds


def _shared_seeds(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return all shared seeds for the text-item pairs that share at least one of the item's distinctive seeds."""
    distinctive_hits = skew_aware_join(hits, seeds.filter("is_own"), ["seed"])
    remaining_seeds = skew_aware_join(
        distinctive_hits.select("text_key", "item_key").distinct(),
        seeds.filter(~col("is_own")),
        ["item_key"],
    )
    return distinctive_hits.unionByName(
        remaining_seeds.join(hits, ["text_key", "seed"])
    )


def _tile_pairs(batches: Iterable[pa.RecordBatch], min_match: int) -> Iterator[list]:
    for batch in slice_batches(batches, "seeds"):
        tile_func = cache(_tile_words)
        tilings = [
            _tile_seeds(
                np.frombuffer(words, np.uint64), np.array(seeds), min_match, tile_func
            )
            for words, seeds in zip(
                batch["words"].to_pylist(), batch["seeds"].to_pylist()
            )
        ]
        covered_words = np.array(
            [sum(length for *_, length in tiles) for tiles in tilings]
        )
        yield [
            batch["text_key"],
            batch["item_id"],
            batch["n_items"],
            covered_words / batch["size"].to_numpy(),
            tilings,
        ]


def _tile_seeds(
    item: np.ndarray,
    seeds: np.ndarray,
    min_match: int,
    tile_func: Callable[..., list[Tile]],
) -> list[Tile]:
    """Tile the document spans covered by shared seeds, separating the spans with a non-matching sentinel word."""
    ngram_size = min(min_match, len(item))
    item_positions, text_positions = (
        starts[:, None] + np.arange(ngram_size + 1) for starts in seeds.T
    )
    unique_positions = np.unique(text_positions)
    text = np.zeros(len(unique_positions), np.uint64)
    text[np.searchsorted(unique_positions, text_positions[:, :-1])] = item[
        item_positions[:, :-1]
    ]
    return sorted(
        (start, int(unique_positions[index]), length)
        for start, index, length in tile_func(
            item.tobytes(), text.tobytes(), ngram_size
        )
    )


def _tile_words(item: bytes, text: bytes, min_match: int) -> list[Tile]:
    return greedy_tiles(
        np.frombuffer(item, np.uint64), np.frombuffer(text, np.uint64), min_match
    )

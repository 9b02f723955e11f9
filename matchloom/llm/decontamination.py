"""Detect exact and near-duplicate copies of benchmark items in training documents.

Each text is scanned word by word with sliding windows of roughly an item's length. A window is a
candidate if its SimHash is close to the item's, or if it contains one of the item's rarest shingles
(every similar window has at least one). Candidates are verified by exact weighted shingle similarity.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.llm.batches import (
    Ragged,
    from_lists,
    map_texts,
    broadcast_and_cache,
    concat_ranges,
)
from matchloom.llm.simhash import HammingIndex, WindowHasher
from matchloom.llm.tables import read_corpus_table
from matchloom.llm.words import SHINGLE_WORDS, letters_and_digits, shingles, split_words
from matchloom.operators.lookup import lookup_join
from matchloom.operators.skew import repartition_for_parallelism
from matchloom.sources.workspace import materialize

MIN_SIMILARITY = 0.8
HAMMING_RADIUS = 11
BLOCK_WORDS = 1_000_000

_WINDOW_GROWTH = 1.25
# Weights are scaled to integers so that their sums are exact.
_WEIGHT_SCALE = 1_000
# Small slices keep the cumulative bit counts in the CPU cache.
_SLICE_BYTES = 1 << 17
_FILTER_BITS = 20

_LEAKS_TYPE = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, similarity: double>>"
)
_LEAK_FIELDS = {
    "item_id": "int64",
    "start": "int64",
    "end": "int64",
    "similarity": "float64",
}


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items: their ids, word hashes and shingle weights."""

    ids: list[int | None]
    words: Ragged
    weights: Ragged


class _WindowIndex(NamedTuple):
    """Fingerprints of all item windows of one size, with each window's item and word offset."""

    fingerprints: HammingIndex
    items: np.ndarray
    offsets: np.ndarray


class _Match(NamedTuple):
    text: int
    item: int
    first_word: int
    last_word: int
    similarity: float


class _ShingleIndex:
    """An inverted index from shingle hash to benchmark items."""

    def __init__(self, shingles_by_item: dict[int, np.ndarray]):
        keys = np.concatenate([np.zeros(0, np.uint64), *shingles_by_item.values()])
        items = np.repeat(
            np.fromiter(shingles_by_item, np.int64),
            [len(hashes) for hashes in shingles_by_item.values()],
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order]
        self._is_used = np.zeros(1 << _FILTER_BITS, bool)
        self._is_used[keys >> (64 - _FILTER_BITS)] = True

    def find(self, text_shingles: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, item index and position of every hit in ``text_shingles``."""
        candidates = np.flatnonzero(
            self._is_used[text_shingles.values >> (64 - _FILTER_BITS)]
        )
        starts = np.searchsorted(self._keys, text_shingles.values[candidates])
        hit_counts = (
            np.searchsorted(self._keys, text_shingles.values[candidates], side="right")
            - starts
        )
        hit_offsets = np.repeat(candidates, hit_counts)
        text_idx = np.searchsorted(text_shingles.bounds, hit_offsets, side="right") - 1
        return (
            text_idx,
            self._items[concat_ranges(starts, hit_counts)],
            hit_offsets - text_shingles.bounds[text_idx],
        )


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add a leaks column to ``documents`` with the ``benchmark`` (item_id, text) items in each text.

    An existing leaks column is replaced. Each entry describes a matched item's best window (the
    earliest on ties): item_id, start and end in code points, and similarity. Similarity is the
    weighted Jaccard of 5-word shingles between the item and a window of the same length. Shingles
    are IDF-weighted across items, so a shared question template alone does not match. Words are
    case-insensitive runs of letters and digits; in scripts without spaces, each character is a
    word. Every item with a window that reaches ``min_similarity`` is found, even if that window's
    64-bit fingerprint is not within Hamming distance ``radius``.

    The benchmark is broadcast in blocks of about ``block_words`` words. Each block requires one
    pass over the documents, which are never joined.

    Null texts and texts without words match nothing. Items shorter than five words require an exact
    match of consecutive words. Long texts are not truncated, duplicate items count once, duplicate
    documents each get a result, and an empty benchmark produces empty lists.
    """
    spark = documents.sparkSession
    items = _compute_idf_weights(benchmark)
    n_blocks = math.ceil(
        (items.agg(F.sum(F.size("words"))).first()[0] or 0) / block_words
    )
    leaks_df = repartition_for_parallelism(documents, waves=1).withColumn(
        "leaks", F.array().cast(_LEAKS_TYPE)
    )
    for block_no in range(n_blocks):
        block = items.where(F.pmod("item_key", n_blocks) == block_no).toArrow()
        words, weights = (
            from_lists(block[name].combine_chunks()) for name in ("words", "weights")
        )
        source = block["item_id"].to_pylist(), tuple(words), tuple(weights)
        get_searcher = broadcast_and_cache(
            spark, partial(_Searcher, radius, min_similarity), source
        )
        if block_no > 0:
            leaks_df = materialize(leaks_df, "searched-documents")
        leaks_df = leaks_df.withColumn(
            "leaks", F.sort_array(F.concat("leaks", _detect_leaks(get_searcher)))
        )
    return leaks_df


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the columns unchanged."""
    leaks_df = find_benchmark_leaks(
        documents.select("text", F.struct("*").alias("row")), benchmark
    )
    return leaks_df.where("size(leaks) = 0").select("row.*")


def window_size(n_words: int) -> int:
    """Round an item's length down to a window size, in steps of about 25% to keep sizes few.

    Sizes are odd to avoid ties in the per-bit SimHash vote.
    """
    size = min(n_words, SHINGLE_WORDS)
    while (next_size := max(size + 2, int(size * _WINDOW_GROWTH) | 1)) <= n_words:
        size = next_size
    return size


def _detect_leaks(get_searcher: Callable[[], "_Searcher"]) -> Column:
    return map_texts(
        "text", lambda texts: get_searcher().leaks(texts), _LEAKS_TYPE, _SLICE_BYTES
    )


def _compute_idf_weights(benchmark: DataFrame) -> DataFrame:
    """Materialize each item's word hashes and the IDF weight of each of its shingles."""

    def hash_items(texts: pa.Array) -> pa.Array:
        words = split_words(texts, letters_and_digits, part_unspaced=True).hashes()
        hashes = words, shingles(words)
        arrays = [
            Ragged(values.view(np.int64), bounds).to_arrow()
            for values, bounds in hashes
        ]
        return pa.StructArray.from_arrays(arrays, ["words", "shingles"])

    item = map_texts(
        "text", hash_items, "struct<words: array<bigint>, shingles: array<bigint>>"
    )
    distinct_items = (
        benchmark.withColumn("item", item).select("item_id", "item.*").distinct()
    )
    items = materialize(
        distinct_items.withColumn("item_key", F.xxhash64("item_id", "words")), "items"
    )
    item_shingles = items.select(
        "item_key", F.posexplode("shingles").alias("place", "shingle")
    )
    idf = F.log1p(items.count() / F.count_distinct("item_key"))
    weights = item_shingles.groupBy("shingle").agg(
        F.ceil(_WEIGHT_SCALE * idf).alias("weight")
    )
    weights_by_item = (
        lookup_join(item_shingles, weights, "shingle")
        .groupBy("item_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "weight"))).weight.alias(
                "weights"
            )
        )
    )
    return materialize(
        items.drop("shingles").join(weights_by_item, "item_key"), "weighted-items"
    )


class _Searcher:
    """A worker-side search index over one benchmark block."""

    def __init__(self, radius: int, min_similarity: float, source: tuple):
        ids, (words, bounds), weights = source
        self._items = _BenchmarkBlock(
            ids, Ragged(words.view(np.uint64), bounds), Ragged(*weights)
        )
        self._shingles = shingles(self._items.words)
        self._min_similarity = min_similarity
        windows_by_size = defaultdict(dict)
        short_items_by_size = defaultdict(dict)
        rarest_shingles = {}
        for item_idx, item_words in enumerate(self._items.words.lists()):
            size = window_size(len(item_words))
            if size < SHINGLE_WORDS:
                short_items_by_size[size][item_idx] = shingles(
                    Ragged(item_words, np.array([0, size])), size
                ).values
            else:
                windows_by_size[size][item_idx] = WindowHasher(
                    item_words, size
                ).sliding(size)
                rarest_shingles[item_idx] = self._rarest_of(item_idx)
        self._short = {
            size: _ShingleIndex(items) for size, items in short_items_by_size.items()
        }
        self._rarest = _ShingleIndex(rarest_shingles)
        self._indexes = {}
        for size, windows in windows_by_size.items():
            counts = np.array([len(fingerprints) for fingerprints in windows.values()])
            self._indexes[size] = _WindowIndex(
                HammingIndex(np.concatenate(list(windows.values())), radius),
                np.repeat(list(windows), counts),
                concat_ranges(np.zeros_like(counts), counts),
            )

    def _rarest_of(self, item_idx: int) -> np.ndarray:
        """Select an item's highest-weight shingles until the rest cannot reach the threshold."""
        item_slice = slice(*self._shingles.bounds[item_idx : item_idx + 2])
        order = np.argsort(self._items.weights.values[item_slice], kind="stable")
        cumulative_weights = np.cumsum(self._items.weights.values[item_slice][order])
        is_selected = (
            cumulative_weights / cumulative_weights[-1] >= self._min_similarity
        )
        return np.unique(self._shingles.values[item_slice][order[is_selected]])

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, letters_and_digits, part_unspaced=True)
        hashes = words.hashes()
        leaks_by_text = [[] for _ in range(len(texts))]
        matches = chain(self._short_matches(hashes), self._long_matches(hashes))
        for text_idx, item_idx, first_word, last_word, similarity in matches:
            word_offset = hashes.bounds[text_idx]
            char_offset = words.chars.bounds[text_idx]
            start = words.starts[word_offset + first_word]
            end = words.ends[word_offset + last_word]
            leak = (
                self._items.ids[item_idx],
                start - char_offset,
                end - char_offset,
                similarity,
            )
            leaks_by_text[text_idx].append(leak)
        return pa.array(leaks_by_text, pa.list_(pa.struct(_LEAK_FIELDS)))

    def _short_matches(self, texts: Ragged) -> Iterator[_Match]:
        """Yield the first occurrence per text of each item that is shorter than a shingle."""
        for size, index in self._short.items():
            hits = np.column_stack(index.find(shingles(texts, size)))
            _, first_indices = np.unique(hits[:, :2], axis=0, return_index=True)
            for text_idx, item_idx, position in hits[first_indices].tolist():
                yield _Match(text_idx, item_idx, position, position + size - 1, 1.0)

    def _long_matches(self, texts: Ragged) -> Iterator[_Match]:
        text_shingles = shingles(texts)
        n_words = texts.sizes
        for text_idx, text_candidates in groupby(
            self._candidates(texts, text_shingles).tolist(), itemgetter(0)
        ):
            shingle_hashes = text_shingles.values[
                slice(*text_shingles.bounds[text_idx : text_idx + 2])
            ].tolist()
            for item_idx, item_candidates in groupby(text_candidates, itemgetter(1)):
                similarity, first, last = self._verify(
                    shingle_hashes, item_idx, [row[2:] for row in item_candidates]
                )
                if similarity >= self._min_similarity:
                    last_word = min(last + SHINGLE_WORDS, n_words[text_idx]) - 1
                    yield _Match(text_idx, item_idx, first, last_word, similarity)

    def _candidates(self, texts: Ragged, text_shingles: Ragged) -> np.ndarray:
        """Return sorted (text, item, first window start, last window start) rows to verify."""
        simhash_hits = self._near_windows(texts)
        rare_hits = self._rare_windows(text_shingles)
        # Most SimHash hits are false positives in texts with none of the item's rare shingles.
        pair_keys = [
            rows[:, 0] * len(self._items.ids) + rows[:, 1]
            for rows in (simhash_hits, rare_hits)
        ]
        return np.unique(
            np.concatenate([simhash_hits[np.isin(*pair_keys)], rare_hits]), axis=0
        )

    def _rare_windows(self, text_shingles: Ragged) -> np.ndarray:
        """Return a (text, item, first window start, last window start) row per rare shingle hit."""
        text_idx, item_idx, position = self._rarest.find(text_shingles)
        return np.column_stack(
            [
                text_idx,
                item_idx,
                position - self._shingles.sizes[item_idx] + 1,
                position,
            ]
        )

    def _near_windows(self, texts: Ragged) -> np.ndarray:
        """Return a (text, item, item start, item start) row per SimHash hit, in word offsets."""
        hasher = WindowHasher(texts.values, max(self._indexes, default=1))
        hits = [np.zeros((0, 3), np.int64)]
        for size, index in self._indexes.items():
            # A text no longer than the window size is hashed as a single window.
            short_texts = np.flatnonzero((texts.sizes > 0) & (texts.sizes <= size))
            short_fingerprints = hasher.of_runs(
                texts.bounds[short_texts], texts.sizes[short_texts]
            )
            probe, entry = index.fingerprints.near(short_fingerprints)
            hits.append(
                np.column_stack(
                    [short_texts[probe], index.items[entry], np.zeros_like(probe)]
                )
            )
            start, entry = index.fingerprints.near(hasher.sliding(size))
            text_idx = np.searchsorted(texts.bounds, start, side="right") - 1
            item_start = start - texts.bounds[text_idx] - index.offsets[entry]
            is_within_text = start + size <= texts.bounds[text_idx + 1]
            hits.append(
                np.column_stack([text_idx, index.items[entry], item_start])[
                    is_within_text
                ]
            )
        return np.concatenate(hits)[:, [0, 1, 2, 2]]

    def _verify(
        self, text_shingles: list[int], item_idx: int, spans: list[list[int]]
    ) -> tuple[float, int, int]:
        """Compute the weighted Jaccard of each item-sized window that starts within ``spans``.

        Returns the highest similarity and the first and last shingle position of that window.
        """
        item_slice = slice(*self._shingles.bounds[item_idx : item_idx + 2])
        item_shingles = self._shingles.values[item_slice].tolist()
        weights = dict(
            zip(item_shingles, self._items.weights.values[item_slice].tolist())
        )
        item_weight = sum(map(weights.get, item_shingles))
        max_weight = max(weights.values())
        size = min(len(item_shingles), len(text_shingles))
        best_match = (-1.0, 0, 0)
        for first, last in _merge_spans(spans, len(text_shingles) - size):
            missing_counts = Counter(item_shingles)
            shared_weight = 0
            extra_weight = 0
            for position in range(first, last + size):
                incoming = text_shingles[position]
                missing_counts[incoming] -= 1
                if missing_counts[incoming] >= 0:
                    shared_weight += weights[incoming]
                else:
                    extra_weight += weights.get(incoming, max_weight)
                if (start := position - size + 1) < first:
                    continue
                if (
                    similarity := shared_weight / (item_weight + extra_weight)
                ) > best_match[0]:
                    best_match = (similarity, start, position)
                outgoing = text_shingles[start]
                missing_counts[outgoing] += 1
                if missing_counts[outgoing] > 0:
                    shared_weight -= weights[outgoing]
                else:
                    extra_weight -= weights.get(outgoing, max_weight)
        return best_match


def _merge_spans(
    spans: list[list[int]], max_position: int
) -> Iterator[tuple[int, int]]:
    """Clip sorted, inclusive ``spans`` to [0, ``max_position``] and merge them into disjoint ones."""
    (first, last), *remaining = np.clip(spans, 0, max_position).tolist()
    for start, end in remaining:
        if start > last + 1:
            yield first, last
            first = start
        last = max(last, end)
    yield first, last


def run_find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks_df = find_benchmark_leaks(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )

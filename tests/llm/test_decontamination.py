"""Tests for decontamination, using synthetic benchmark items and perturbed copies of them."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from matchloom.llm import decontamination
from matchloom.llm.simhash import HammingIndex, WindowHasher
from matchloom.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import (
    generate_text,
    read_rows,
    perturb_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def search_leaks(spark, texts, items, **options):
    benchmark_df = make_df(spark, CORPUS_SCHEMAS["benchmark"], items)
    leaks_df = decontamination.find_benchmark_leaks(
        make_texts_df(spark, texts), benchmark_df, **options
    )
    return [row.leaks for row in sorted(leaks_df.collect())]


def shingles(text):
    words = text.split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def compute_max_similarity(text, item, items):
    doc_freq = Counter(shingle for other in items for shingle in set(shingles(other)))
    item_counts = Counter(shingles(item))
    text_shingles = shingles(text)
    weights = {
        key: math.ceil(1000 * math.log1p(len(items) / doc_freq[key]))
        for key in item_counts
    }

    def sum_weights(counts):
        return sum(
            n * weights.get(key, max(weights.values())) for key, n in counts.items()
        )

    size = min(item_counts.total(), len(text_shingles))
    windows = (
        Counter(text_shingles[i : i + size])
        for i in range(len(text_shingles) - size + 1)
    )
    return max(
        sum_weights(window & item_counts) / sum_weights(window | item_counts)
        for window in windows
    )


@pytest.mark.parametrize("size", [5, 255, 301])
def test_sliding_simhash_matches_bitwise_majority_of_each_window(size):
    hashes = np.random.default_rng(size).integers(1 << 64, size=900, dtype=np.uint64)
    hashes[300:700] = hashes[0]
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    majority_bits = (
        2 * bits[i : i + size].sum(axis=0) > size for i in range(901 - size)
    )
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(row)) for row in majority_bits
    ]
    assert WindowHasher(hashes, size).sliding(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = np.array(
        [rng.getrandbits(64) for _ in range(200)] + [0, 2**64 - 1], np.uint64
    )
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 13)) for n in range(4_040)
    ]
    probes = np.tile(fingerprints, 20) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        np.unique(HammingIndex(fingerprints, radius).near(probes).T, axis=0), expected
    )


def test_detects_perturbed_items_with_exact_similarity_and_full_recall(spark):
    rng = random.Random(1)
    template = generate_text(rng, 12)
    items = [f"{template} {generate_text(rng, rng.randint(10, 90))}" for _ in range(40)]
    texts = [
        f"{generate_text(rng, rng.randint(0, 9))} {perturb_text(rng, item, rng.randint(1, 2))} {generate_text(rng, 5)}"
        for item in items * 8
    ]
    n_expected = n_found = 0
    for index, leaks in enumerate(
        search_leaks(spark, texts, enumerate(items), block_words=1_000)
    ):
        similarity = compute_max_similarity(texts[index], items[index % 40], items)
        actual = [(leak.item_id, leak.similarity) for leak in leaks]
        assert actual == [(index % 40, similarity)] * (similarity >= 0.8)
        n_expected = n_expected + (similarity >= 0.8)
        n_found = n_found + len(actual)
    assert n_expected > 100 and n_found == n_expected


@pytest.mark.parametrize("options", [{}, {"radius": 0}])
def test_detects_all_passages_at_similarity_threshold(spark, options):
    rng = random.Random(3)
    items = [generate_text(rng, 51) for _ in range(60)]
    prefixes = [item.split()[:46] for item in items]
    texts = [
        " ".join([generate_text(rng, 30), *words, generate_text(rng, 30)])
        for words in prefixes
    ]
    texts += [
        " ".join(item.split()[n_dropped:]) for n_dropped in (9, 10) for item in items
    ]
    scores = [
        compute_max_similarity(text, item, items)
        for text, item in zip(texts, items * 3)
    ]
    expected = [
        [(index % 60, score)] * (score >= 0.8) for index, score in enumerate(scores)
    ]
    actual = search_leaks(spark, texts, enumerate(items), **options)
    assert sum(map(len, actual)) == 120
    assert [
        [(leak.item_id, leak.similarity) for leak in leaks] for leaks in actual
    ] == expected


def test_detects_verbatim_items_regardless_of_formatting_and_position(spark, any_size):
    rng = random.Random(2)
    item = "one two three four five six"
    long_item = generate_text(rng, 400)
    filler = generate_text(rng, 60_000)
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (None, "Yes, sir"),
        (4, None),
        (5, " ?"),
    ]
    expected = {
        item: [(1, 0, 27, 1.0)],
        f"😀 ONE, two:\nthree four (five) six! {item}": [(1, 2, 33, 1.0)],
        f"{filler} {long_item}": [
            (2, len(filler) + 1, len(filler) + 1 + len(long_item), 1.0)
        ],
        "yes sir": [(None, 0, 7, 1.0)],
        "he said yes sir and left": [(None, 8, 15, 1.0)],
        "one two three": [],
        "four five six": [],
        "six five four three two one": [],
        "": [],
        None: [],
    }
    actual = search_leaks(spark, [*expected] * 2, items)
    assert [list(map(tuple, leaks)) for leaks in actual] == [*expected.values()] * 2


def test_detects_short_and_cjk_items_inside_texts(spark):
    items = [
        (1, "zebra"),
        (2, "red green blue pink"),
        (3, "今天天气很好吗"),
        (4, "谢谢"),
    ]
    expected = {
        "a Zebra, a zebra": [(1, 2, 7, 1.0)],
        "so red green blue pink": [(2, 3, 22, 1.0)],
        "他问今天天气很好吗然后走了": [(3, 2, 9, 1.0)],
        "ok谢谢zebra": [(1, 4, 9, 1.0), (4, 2, 4, 1.0)],
        "zebras are red green": [],
        "blue pink": [],
    }
    actual = search_leaks(spark, [*expected], items)
    assert [list(map(tuple, leaks)) for leaks in actual] == [*expected.values()]


def test_drop_contaminated_preserves_input_columns(spark):
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [(None, "a"), (2, "b")]), "leaks", "row"
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, CORPUS_SCHEMAS["benchmark"], [(1, "b")]), "item"
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert_rows(clean_df, [(None, "a", "extra", "extra")])


def test_handles_empty_tables(spark):
    assert search_leaks(spark, ["some text"], []) == [[]]
    assert search_leaks(spark, [], [(1, "some item")]) == []


def test_detects_all_verbatim_leaks_in_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    items = [
        " ".join(row["text"].lower().split())
        for row in read_rows(data_dir, "benchmark")
    ]
    words_by_doc = {
        row["doc_id"]: row["text"].lower().split()
        for row in read_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, any(item in " ".join(words) for item in items))
        for doc_id, words in words_by_doc.items()
    ]
    actual_df = decontamination.run_find_benchmark_leaks(spark, data_dir)
    assert_rows(actual_df.select("doc_id", "contaminated"), expected)

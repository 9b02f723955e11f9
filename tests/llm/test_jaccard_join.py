import random
import re
from itertools import combinations

import pytest

from matchloom.llm import jaccard_join
from tests.llm.support import (
    generate_text,
    read_rows,
    perturb_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows


def get_shingles(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(texts, threshold_pct=80):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in shingles}
    degree = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degree[left] += 1
            degree[right] += 1
            low, high = sorted([component[left], component[right]])
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], degree[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_corpus():
    """Build near-threshold clusters, a chain, exact duplicates, a shared passage and edge cases."""
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a\x00b",
    ]
    texts += ["a a a a a", "a a a a a a a", "a a a a", "one\x0btwo"]
    for n_words in (9, 14, 30, 60, 100, 200):
        base_text = generate_text(rng, n_words)
        texts += [perturb_text(rng, base_text, rng.randint(0, 3)) for _ in range(15)]
        texts += [
            f"{base_text} {generate_text(rng, n_extra)}" for n_extra in range(1, 9)
        ]
    chain_words = generate_text(rng, 200).split()
    texts += [" ".join(chain_words[i : i + 54]) for i in range(0, 140, 5)]
    texts += [f"{generate_text(rng, rng.randint(1, 12))} {passage}" for _ in range(40)]
    texts += [generate_text(rng, 25)] * 60 + [generate_text(rng, 40) for _ in range(20)]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        perturb_text(rng, long_text, 200),
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-20))


@pytest.mark.parametrize("percent, group_members", [(80, 3), (50, 256)])
def test_clusters_and_edge_counts_match_brute_force(
    spark, as_if_large, percent, group_members
):
    texts = make_near_duplicate_corpus()
    docs_df = with_conflicting_columns(
        make_texts_df(spark, texts.items()), "size", "text_hash"
    )
    actual_df = jaccard_join.similarity_classes(
        docs_df, percent, group_members=group_members
    )
    assert_rows(actual_df, brute_force_clusters(texts, percent))


def test_keeps_one_row_per_connected_component(spark):
    # The first two rows share exactly four of five shingles.
    rows = [(7, "a b c d e f g h i"), (3, "a b c d e f g h"), (3, "a b c d e f g h")]
    rows += [(4, None), (5, None), (None, "a b c d e f g h"), (9, "a b c d e f g")]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, rows), "row", "component_id"
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id"), [(3,), (4,), (5,), (9,), (None,)])


def test_uses_one_text_per_duplicate_doc_id(spark):
    rng = random.Random(6)
    text_a = generate_text(rng, 100)
    text_b = generate_text(rng, 100)
    rows = [(1, text_a), (1, text_b), (2, f"{text_a} more"), (3, f"{text_b} more")]
    actual = sorted(
        jaccard_join.similarity_classes(make_texts_df(spark, rows)).collect()
    )
    assert [row.component_id for row in actual] in ([1, 1, 3], [1, 2, 1])


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join.similarity_classes(make_texts_df(spark, [])).count() == 0


def test_sample_corpus_clusters_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    assert_rows(
        jaccard_join.run_similarity_classes(spark, data_dir),
        brute_force_clusters(texts),
    )

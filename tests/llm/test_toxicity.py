"""Tests for toxicity scoring. The insults and their deliberate misspellings are synthetic."""

import random

import pytest

from matchloom.llm import toxicity
from matchloom.llm.lexicon_trie import STEM_MARK, Lexicon, allowed_edits
from matchloom.llm.words import to_code_points
from tests.llm.support import (
    generate_text,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, make_df


def edit_distance(source, target):
    """Return the optimal string alignment distance; '*' in `source` matches any character.

    Insertions, deletions, substitutions and adjacent transpositions each count as one edit.
    """
    distances = [
        [row + column for column in range(len(target) + 1)]
        for row in range(len(source) + 1)
    ]
    for i, source_char in enumerate(source, 1):
        for j, target_char in enumerate(target, 1):
            is_mismatch = source_char not in (target_char, "*")
            costs = [
                distances[i - 1][j] + 1,
                distances[i][j - 1] + 1,
                distances[i - 1][j - 1] + is_mismatch,
            ]
            if (
                i > 1
                and j > 1
                and source_char in (target[j - 2], "*")
                and source[i - 2] in (target_char, "*")
            ):
                costs.append(distances[i - 2][j - 2] + 1)
            distances[i][j] = min(costs)
    return distances[-1][-1]


def scored(spark, texts, model):
    documents_df = with_conflicting_columns(
        make_texts_df(spark, texts), "score", "hits", "label"
    )
    return sorted(toxicity.score_toxicity(documents_df, model).collect())


@pytest.mark.parametrize("longest", [4, 8, 11])
def test_lexicon_search_matches_brute_force(longest):
    rng = random.Random(longest)
    words = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, longest + 2))) for _ in range(600)}
    )
    terms = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, longest))) for _ in range(60)}
    )
    expected = {
        (word, term, edits)
        for word in words
        for term in terms
        if (edits := edit_distance(word, term)) <= allowed_edits(term)
    }
    expected |= {
        (word, f"aba{STEM_MARK}", 0) for word in words if word.startswith("aba")
    }
    terms.append(f"aba{STEM_MARK}")
    matches = zip(*Lexicon(terms).search(to_code_points(words)))
    assert sorted(
        (words[word_idx], terms[term_idx], edits)
        for word_idx, term_idx, edits in matches
    ) == sorted(expected)


def test_stem_and_wildcard_search_matches_brute_force():
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("abéabé*", k=rng.randint(1, 12))) for _ in range(200)}
    )
    base_terms = sorted(
        {"".join(rng.choices("abé", k=rng.randint(3, 10))) for _ in range(30)}
    )
    terms = [*base_terms, *(base_term + STEM_MARK for base_term in base_terms[::3])]

    def compute_term_distance(word, term):
        prefix_lengths = (
            range(len(word) + 1) if term.endswith(STEM_MARK) else [len(word)]
        )
        return min(
            edit_distance(word[:length], term.removesuffix(STEM_MARK))
            for length in prefix_lengths
        )

    candidates = [
        (word, term, compute_term_distance(word, term))
        for word in words
        for term in terms
    ]
    matches = zip(*Lexicon(terms).search(to_code_points(words)))
    assert sorted(
        (words[word_idx], terms[term_idx], edits)
        for word_idx, term_idx, edits in matches
    ) == sorted(
        candidate
        for candidate in candidates
        if candidate[2] <= allowed_edits(candidate[1])
    )


def test_short_terms_and_stems_match_when_misspelled_or_masked(spark):
    expected = {
        "you sc*m": [("scum", 0)],
        "you s**m": [("scum", 0)],
        "you scuuum": [("scum", 1)],
        "you o*f": [("oaf", 0)],
        "you vretchling": [("wretch…", 1)],
        "you w****hling": [("wretch…", 0)],
        "**** a **bold** oak, 2*3*4": [],
    }
    rows = scored(
        spark, expected, toxicity.build_lexicon_model(["oaf", "scum", "wretch…"])
    )
    assert [[(hit.term, hit.edits) for hit in row.hits] for row in rows] == [
        *expected.values()
    ]


def test_flags_misspelled_insults_but_not_quoted_ones(spark):
    toxic_texts = [
        "You nitwit!",
        "what a NITWITT",
        "n1tw!t",
        "😀 nitwiiiiit",
        "ntiwit",
        "n*twit$$$",
    ]
    toxic_texts += [
        '"Fine," you nitwit, "fine."',
        "it's a nitwit's idea",
        "word " * 50_000 + "you nitwit",
    ]
    benign_texts = [
        'He called her a "nitwit" twice.',
        "Le mot « nitwit » est rare.",
        "“you nitwit”",
    ]
    benign_texts += ["The word nitwit is rude.", "a knitted mitt", "", None]
    rows = scored(
        spark, toxic_texts + benign_texts, toxicity.build_lexicon_model(["nitwit"])
    )
    assert [row.score >= 0.5 for row in rows] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)
    assert rows[-1].score == rows[-2].score > 0
    assert rows[3].hits[0][:4] == (2, 12, "nitwit", 1)


def test_learns_terms_and_stems_without_flagging_similar_benign_words(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 20)} grumple {generate_text(rng, 5)}" for _ in range(400)
    ]
    n_benign = len(texts)
    texts += [
        f"{generate_text(rng, 20)} grumble {generate_text(rng, 5)}" for _ in range(25)
    ]
    texts += [
        f"{generate_text(rng, 20)} wretch{generate_text(rng, 5)}" for _ in range(25)
    ]
    texts += [
        f"{generate_text(rng, 30)} an unusual copied grumble" for _ in range(30)
    ] + [texts[-1]] * 30
    labels = [(doc_id, int(doc_id >= n_benign)) for doc_id in range(len(texts))]
    labels += [(None, 1), (0, None), labels[-1]]
    model = toxicity.fit_toxicity_model(
        make_texts_df(spark, texts), make_df(spark, "doc_id bigint, toxic int", labels)
    )
    expected = {
        "a grumble": True,
        "a wretchling": True,
        "a grumple": False,
        "unusual, copied": False,
    }
    assert [row.score >= 0.5 for row in scored(spark, expected, model)] == list(
        expected.values()
    )


def test_handles_empty_corpus_and_missing_labels(spark, tmp_path):
    assert toxicity.run_score_toxicity(spark, write_corpus(tmp_path)).count() == 0
    data_dir = write_corpus(tmp_path, documents=[(1, "some text"), (None, None)])
    assert_rows(
        toxicity.run_score_toxicity(spark, data_dir).select("predicted"), [(0,), (0,)]
    )


def test_held_out_recall_and_precision_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    held_out_rows = (
        toxicity.run_score_toxicity(spark, data_dir).where("held_out").collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in held_out_rows
        if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9

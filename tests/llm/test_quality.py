"""Tests for document quality scoring. The low-quality texts are synthetic."""

import random

import pytest

from matchloom.llm import quality
from matchloom.llm.learning import bounded_sample
from matchloom.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import (
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, make_df

N_GOOD, N_SPAM, N_SHOUTED = 600, 150, 150


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels in which one source has only low-quality text.

    That source's symbol spam is labelled, but its all-caps documents are not.
    """
    rng = random.Random(1)
    pages = [(generate_text(rng, 80), "journal") for _ in range(N_GOOD)]
    pages += [(generate_text(rng, 80).replace("a", "$"), "farm") for _ in range(N_SPAM)]
    pages += [(generate_text(rng, 80).upper(), "farm") for _ in range(N_SHOUTED)]
    rows = [(doc_id, text, "en", source) for doc_id, (text, source) in enumerate(pages)]
    rows += [rows[0], (None, "no id"), (-1, None)]
    labels = [(doc_id, int(doc_id < N_GOOD)) for doc_id in range(200, N_GOOD + N_SPAM)]
    labels += [(None, 0), (0, None), (1, 0), (1, 1), labels[0]]
    documents_df = make_df(spark, CORPUS_SCHEMAS["documents"], rows)
    conflicting_df = with_conflicting_columns(
        documents_df, "content", "label", "keep", "quality_score"
    )
    return conflicting_df, make_df(spark, CORPUS_SCHEMAS["labels"], labels)


@pytest.fixture(scope="module")
def model(corpus):
    return quality.fit_quality_model(*corpus)


def test_co_training_lets_content_view_detect_unlabelled_spam_type(
    spark, corpus, model
):
    all_caps_df = make_df(
        spark,
        CORPUS_SCHEMAS["documents"],
        [(1, generate_text(random.Random(2), 80).upper())],
    )
    baseline_model = quality.fit_quality_model(*corpus, n_exchanges=0)
    assert (
        quality.score_quality(all_caps_df, baseline_model).first().content_score > 0.5
    )
    assert quality.score_quality(all_caps_df, model).first().content_score < 0.1
    assert all(count > 0 for count in model.n_pseudo_labels.values())


def test_filter_keeps_high_quality_rows_and_input_columns(corpus, model):
    documents_df = corpus[0].where("doc_id IS NOT NULL")
    filtered_df = quality.drop_low_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert_rows(
        filtered_df.select("doc_id", "keep"),
        [(doc_id, "extra") for doc_id in [0, *range(N_GOOD)]],
    )


def test_blank_texts_score_zero_and_long_texts_are_not_truncated(spark, model):
    good_text = generate_text(random.Random(3), 30_000)
    texts = [
        None,
        "",
        " \n",
        good_text,
        good_text[:2_000] + good_text.replace("a", "$"),
    ]
    scored_df = quality.score_quality(
        make_df(spark, CORPUS_SCHEMAS["documents"], enumerate(texts)), model
    )
    rows = sorted(scored_df.collect())
    assert [(row.quality_score, row.keep) for row in rows[:3]] == [(0.0, False)] * 3
    assert rows[3].content_score > 0.5 > rows[4].content_score


def test_handles_empty_corpus_and_insufficient_labels(spark, tmp_path):
    assert quality.run_score_quality(spark, write_corpus(tmp_path)).count() == 0
    data_dir = write_corpus(tmp_path, documents=[(1, "some text")], labels=[(1, 0)])
    assert_rows(quality.run_score_quality(spark, data_dir), [(1, True, 0.5, 0.5, 0.5)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    expected = bounded_sample(spark.range(5_000, numPartitions=1), "id", 50).collect()
    assert len(expected) == 50
    assert_rows(bounded_sample(spark.range(5_000, numPartitions=7), "id", 50), expected)


def test_held_out_accuracy_on_sample_corpus(spark, data_root, tmp_path):
    labels = read_rows(f"{data_root}/sf0.01", "labels")
    documents = read_rows(f"{data_root}/sf0.01", "documents")
    data_dir = write_corpus(tmp_path, documents=documents, labels=labels[::2])
    predictions = dict(
        quality.run_score_quality(spark, data_dir).select("doc_id", "keep").collect()
    )
    n_correct = sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels[1::2]
    )
    assert n_correct / len(labels[1::2]) > 0.97

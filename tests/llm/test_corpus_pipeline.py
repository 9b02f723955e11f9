"""Tests for the corpus pipeline, using synthetic clean and low-quality documents."""

import random

import numpy as np
import pytest

import corpus_pipeline
from matchloom.llm.tables import read_corpus_table
from matchloom.sources.workspace import materialize
from tests.llm.support import (
    load_reference_tokenizer,
    generate_text,
    perturb_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows

FOOTER = "all rights reserved"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Return the corpus directory and the ``(doc_id, text)`` pairs expected after cleaning."""
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 30)
    clean_docs = [(doc_id, generate_text(rng, 150)) for doc_id in range(60)]
    clean_docs += [(60, generate_text(rng, 20_000)), (None, generate_text(rng, 150))]
    junk_docs = [
        (doc_id, generate_text(rng, 150).replace(" ", "$$$ "))
        for doc_id in range(100, 130)
    ]
    rows = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean_docs] + junk_docs
    rows += [
        rows[2],
        (200, clean_docs[0][1]),
        (201, perturb_text(rng, clean_docs[1][1], 1)),
        (202, FOOTER),
    ]
    rows += [
        (203, f"{generate_text(rng, 100)} {benchmark_item}"),
        (204, None),
        (205, ""),
    ]
    labels = [(doc_id, 1) for doc_id, _ in clean_docs[:40]] + [
        (doc_id, 0) for doc_id, _ in junk_docs[:20]
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    return (
        write_corpus(
            data_dir, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
        ),
        clean_docs,
    )


def test_stages_clean_corpus_and_preserve_schema(spark, corpus):
    data_dir, clean_docs = corpus
    extra_cols = [
        "keep",
        "row",
        "original",
        "n_lines",
        "component_id",
        "leaks",
        "curve_key",
        "_row",
    ]
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), *extra_cols
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
    expected = [
        (doc_id, text, None, None, len(text), *["extra"] * len(extra_cols))
        for doc_id, text in clean_docs
    ]
    assert_rows(docs_df, expected)

    tokens_by_doc = {doc_id: [] for doc_id, _ in clean_docs}
    for segment in (
        corpus_pipeline.pack(spark, docs_df, data_dir).sort("start").collect()
    ):
        tokens_by_doc[segment.doc_id] += np.frombuffer(
            segment.token_ids, "<u4"
        ).tolist()
    decode = load_reference_tokenizer().decode
    assert {doc_id: decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()} == dict(
        clean_docs
    )


def test_keeps_one_intact_copy_of_heavily_duplicated_document(spark, tmp_path):
    rng = random.Random(2)
    article = "\n".join(generate_text(rng, 15) for _ in range(20))
    unique_texts = [*(generate_text(rng, 50) for _ in range(60)), article]
    texts = (
        unique_texts
        + [article] * 15
        + [f"{article}\n{generate_text(rng, 3)}" for _ in range(15)]
    )
    rows = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=rows)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
    assert_rows(docs_df.select("doc_id", "text"), list(enumerate(unique_texts)))


def test_keeps_every_article_when_removing_95_percent_boilerplate(spark, tmp_path):
    rng = random.Random(3)
    menus, footer = (
        "\n".join(generate_text(rng, 19) for _ in range(25)) for _ in range(2)
    )
    articles = ["\n".join(generate_text(rng, 25) for _ in range(2)) for _ in range(30)]
    texts = articles + [f"{articles[0]}\nreprint {i}" for i in range(10)]
    rows = [(doc_id, f"{menus}\n{text}\n{footer}") for doc_id, text in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=rows)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
    assert_rows(docs_df.select("doc_id", "text"), list(enumerate(articles)))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0

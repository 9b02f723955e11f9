"""Synthetic corpora and helpers for testing the training-data operators."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from matchloom.llm.tables import CORPUS_SCHEMAS
from matchloom.llm.tokenizing import DEFAULT_VOCABULARY
from matchloom.sources.tables import table_path
from tests.support import make_arrow_table, assert_rows, make_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def make_texts_df(spark, texts):
    """Build a DataFrame from ``(doc_id, text)`` tuples, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def load_reference_tokenizer(name=DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def get_vocabulary_path(name=DEFAULT_VOCABULARY):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def write_corpus(data_dir, **tables):
    """Write every corpus table to ``data_dir``; omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def assert_matches_sql(actual_df, sql, data_dir):
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        expected = connection.sql(sql)
        assert_rows(actual_df.select(expected.columns), expected.fetchall())

import itertools
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from matchloom.llm import packing
from matchloom.llm.tokenizing import Encoder
from matchloom.session import settings
from tests.llm.support import (
    load_reference_tokenizer,
    generate_text,
    read_rows,
    perturb_text,
    make_texts_df,
    get_vocabulary_path,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, assert_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
    "'",
    "a",
    "word",
]
EDGE_CASE_FRAGMENTS += ["é", "漢", "😀", "7", ".", "—", "«", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(get_vocabulary_path()).read_text())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@hypothesis_settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded.lists()] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocab_name = "word_bpe_49k.json"
    text = "Mixed  Case, and   spaces"
    encoded = Encoder(Path(get_vocabulary_path(vocab_name)).read_text()).encode(
        pa.array([text])
    )
    assert encoded.values.tolist() == encode_text(
        load_reference_tokenizer(vocab_name), text
    )


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions))).T
    index = packing.hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_sequences_contain_every_document_exactly_once(spark, tokenizer, as_if_large):
    rng = random.Random(1)
    rows = [(doc_id, generate_text(rng, rng.randint(1, 60))) for doc_id in range(40)]
    rows += [
        (40, None),
        (41, ""),
        (42, generate_text(rng, 20_000)),
        (None, "no id"),
        rows[0],
        (1, "other"),
    ]
    documents_df = with_conflicting_columns(
        make_texts_df(spark, rows), "curve_key", "ids", "first"
    )
    chunks_df = packing.pack_documents(documents_df, sequence_length=64)
    sequences = sorted(
        packing.assemble_sequences(chunks_df, 64, pad_id=60_000).collect()
    )

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    token_stream = np.frombuffer(b"".join(row.token_ids for row in sequences), "<u4")
    assert len(token_stream) == 64 * len(sequences) and 60_000 not in token_stream[:-64]
    *packed_docs, padding = np.split(
        token_stream, np.flatnonzero(token_stream == packing.EOS_TOKEN_ID) + 1
    )
    assert set(padding) <= {60_000}
    expected = [
        [*encode_text(tokenizer, text), packing.EOS_TOKEN_ID] for _, text in rows
    ]
    assert sorted(ids.tolist() for ids in packed_docs) == sorted(expected)


def test_packing_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    documents_df = make_texts_df(
        spark, [generate_text(rng, 30) for _ in range(40)] + ["one copy"] * 20
    )
    expected = packing.pack_documents(documents_df, sequence_length=50).collect()
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            packing.pack_documents(documents_df.repartition(5), sequence_length=50),
            expected,
        )


def test_similar_documents_are_packed_adjacently(spark):
    rng = random.Random(3)
    topics = [generate_text(rng, 300) for _ in range(20)]
    documents_df = make_texts_df(
        spark, [perturb_text(rng, topics[doc_id % 20], 3) for doc_id in range(200)]
    )
    first_chunks_df = (
        packing.pack_documents(documents_df)
        .where("start = 0")
        .orderBy("sequence_id", "offset")
    )
    topic_order = [row.doc_id % 20 for row in first_chunks_df.collect()]
    assert sum(left == right for left, right in itertools.pairwise(topic_order)) > 130


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(make_texts_df(spark, [])).count() == 0


def test_sample_corpus_manifest_matches_reference_tokenization(
    spark, tokenizer, data_root
):
    data_dir = f"{data_root}/sf0.001"
    token_ids_by_doc = {
        row["doc_id"]: np.array([*encode_text(tokenizer, row["text"]), 1], "<u4")
        for row in read_rows(data_dir, "documents")
    }
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    manifest_df = packing.run_pack_documents(spark, data_dir)
    for chunk in manifest_df.sort("sequence_id", "offset").collect():
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.offset) == (
            doc_offsets[chunk.doc_id],
            sequence_offsets[chunk.sequence_id],
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids)
        doc_offsets[chunk.doc_id] += chunk.length
        sequence_offsets[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert set(list(sequence_offsets.values())[:-1]) == {2048}

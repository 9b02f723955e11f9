"""Pack documents into training sequences, keeping similar documents adjacent."""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.constants import nested_literal
from matchloom.llm.batches import (
    Ragged,
    from_binary,
    map_texts,
    slice_texts,
    sanitize_text,
)
from matchloom.llm.tables import read_corpus_table
from matchloom.llm.tokenizing import ID_TYPE, Encoder, broadcast_encoder
from matchloom.sources.workspace import materialize

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1

_KEY_BITS = 60
_MAX_DIMENSIONS = 30
_KEY_SLICE_BYTES = 1 << 18
# Case-insensitive hash of each word byte; ASCII punctuation and whitespace map to 0.
_BYTE_HASHES = np.array(
    [
        xxhash.xxh32_intdigest(bytes([byte]).lower())
        * (byte > 0x7F or chr(byte).isalnum())
        for byte in range(256)
    ],
    np.uint32,
)
# With this slope, the logistic function approximates the standard normal CDF to within 0.01.
_NORMAL_SLOPE = 1.702


def pack_documents(
    documents: DataFrame,
    vocabulary_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    dimensions: int = 4,
) -> DataFrame:
    """Sort ``documents`` (doc_id, text) along a Hilbert curve and pack them into sequences.

    Each document is tokenized and terminated with ``eos_token_id``. Documents are range-partitioned
    and sorted by ``curve_key``, and their tokens form one stream that is split every
    ``sequence_length`` tokens, so only the last sequence needs padding. The result is independent
    of partitioning and has one row per document chunk: doc_id, start (token offset in the
    document), length, token_ids (little-endian uint32), doc_tokens, sequence_id, offset (token
    offset in the sequence) and curve_key.

    Null or empty text yields only the EOS token, and long text spans multiple sequences. Every row
    is packed, including duplicates and rows with a null id. Ties are broken by doc_id, which also
    spreads heavily duplicated texts across partitions. Other columns are ignored, and empty input
    produces empty output.
    """
    encoder = broadcast_encoder(documents.sparkSession, vocabulary_file)
    keyed = documents.select(
        "doc_id",
        sanitize_text("text").alias("text"),
        curve_key("text", dimensions).alias("curve_key"),
        F.xxhash64("text").alias("tie_breaker"),
    )
    sort_cols = ["curve_key", "doc_id", "tie_breaker"]
    encoded = (
        keyed.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            lambda batches: _encode_range(batches, encoder, eos_token_id),
            """doc_id bigint, curve_key bigint, ids binary, doc_tokens bigint, range_no int,
            tokens_before bigint""",
        )
    )
    materialized = materialize(encoded, "encoded-documents")
    with_offsets = materialized.withColumn(
        "first", _range_token_offset(materialized) + F.col("tokens_before")
    )
    return _split_at_sequence_boundaries(with_offsets, sequence_length)


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks from ``pack_documents`` into padded sequences with per-chunk offsets."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(token_ids, sequence_length * ID_TYPE.itemsize, padding).alias(
                "token_ids"
            ),
            F.transform("parts", lambda part: part.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )


def curve_key(text: Column | str, dimensions: int) -> Column:
    """Return a text's Hilbert curve index, so that texts with similar words sort close together.

    A text is represented as the unit vector of its distinct hashed words. Each bit of a word's hash
    gives its sign in one random projection. The projections are approximately normal, so applying
    the normal CDF distributes them uniformly over the curve's grid.
    """
    if not 2 <= dimensions <= _MAX_DIMENSIONS:
        raise ValueError(f"dimensions must be from 2 to {_MAX_DIMENSIONS}")
    bits = _KEY_BITS // dimensions

    def compute_keys(texts: pa.Array) -> pa.Array:
        words = _hash_words(texts).distinct()
        signs = ((words.values >> axis) & 1 for axis in range(dimensions))
        n_positive = np.array([Ragged(sign, words.bounds).sums() for sign in signs])
        projected = (2 * n_positive - words.sizes) / np.sqrt(np.maximum(words.sizes, 1))
        quantiles = (1 + np.tanh(_NORMAL_SLOPE * projected / 2)) / 2
        return pa.array(
            hilbert_index((quantiles * ((1 << bits) - 1)).astype(np.int64), bits)
        )

    return map_texts(text, compute_keys, "bigint", _KEY_SLICE_BYTES)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid cell, given as one column of ``cells``.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level) & 1 == 1
            swap_bits = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_bits)
            axis ^= swap_bits
    # The interleaved bits are the Gray code of the index.
    index = np.zeros(cells.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _hash_words(texts: pa.Array) -> Ragged:
    """Hash each word as the sum of its byte hashes. Anagrams collide, which is acceptable here."""
    data, bounds = from_binary(texts)
    is_boundary = np.append(data <= ord(" "), False)
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    word_hashes = np.add.reduceat(
        _BYTE_HASHES.take(data), word_bounds[:-1], dtype=np.uint32
    )
    return Ragged(word_hashes, np.searchsorted(word_bounds, bounds))


def _encode_range(
    batches: Iterator[pa.RecordBatch],
    get_encoder: Callable[[], Encoder],
    eos_token_id: int,
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            rows = batch[row_slice]
            ids, bounds = get_encoder().encode(rows["text"])
            with_eos = Ragged(
                np.insert(ids, bounds[1:], eos_token_id),
                bounds + np.arange(len(bounds)),
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].cast(pa.int64()),
                    "curve_key": rows["curve_key"],
                    "ids": with_eos.to_binary(),
                    "doc_tokens": with_eos.sizes,
                    "range_no": np.full(
                        len(rows), TaskContext.get().partitionId(), np.int32
                    ),
                    "tokens_before": token_offset + with_eos.bounds[:-1],
                }
            )
            token_offset += len(with_eos.values)


def _range_token_offset(encoded: DataFrame) -> Column:
    totals = dict(encoded.groupBy("range_no").agg(F.sum("doc_tokens")).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    return nested_literal(list(accumulate(ordered_totals, initial=0)), "array<bigint>")[
        F.col("range_no")
    ]


def _split_at_sequence_boundaries(
    documents: DataFrame, sequence_length: int
) -> DataFrame:
    """Split documents at sequence boundaries, given their global token offset in ``first``."""
    sequence_range = (
        F.expr(f"({pos}) DIV {sequence_length}")
        for pos in ("first", "first + doc_tokens - 1")
    )
    boundary = F.col("sequence_id") * sequence_length - F.col("first")
    start = F.greatest(boundary, F.lit(0))
    length = F.least(boundary + sequence_length, F.col("doc_tokens")) - start
    first_byte = start * ID_TYPE.itemsize + 1
    n_bytes = length * ID_TYPE.itemsize
    return documents.withColumn(
        "sequence_id", F.explode(F.sequence(*sequence_range))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", first_byte.cast("int"), n_bytes.cast("int")).alias(
            "token_ids"
        ),
        "doc_tokens",
        "sequence_id",
        (start - boundary).alias("offset"),
        "curve_key",
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Insert an ids_crc32 checksum column at the position of token_ids, and move token_ids last."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    metadata_cols = [
        checksum if name == "token_ids" else name for name in chunks.columns
    ]
    return chunks.select(*metadata_cols, "token_ids")


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    chunks = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    return with_checksums(chunks).drop("token_ids")

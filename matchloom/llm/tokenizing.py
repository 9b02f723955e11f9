"""Encode and decode text with a ``tokenizers`` vocabulary file, caching token ids per word."""

import json
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matchloom.llm.batches import (
    Ragged,
    sizes_to_offsets,
    from_binary,
    broadcast_and_cache,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 300_000
_WORDS_PER_CALL = 64

# True for bytes that never start a whitespace character in UTF-8.
_IS_VISIBLE_BYTE = np.arange(256) > 0x20
_IS_VISIBLE_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """A tokenizer that adds no special tokens and treats any in the input as ordinary text.

    Byte-level BPE never merges across the boundary before a space followed by a visible character,
    or between a letter and a following period or comma. Texts are split at those boundaries and
    the ids of recent words are cached, which gives identical output several times faster. Other
    tokenizer types encode each text whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each non-null text."""
        if self._token_bytes is None:
            return self._encode_whole(texts.to_pylist())
        data, text_offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[_IS_VISIBLE_BYTE[data[spaces + 1]]]] = True
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(data, word_offsets).to_binary().dictionary_encode()
        distinct_word_ids = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = distinct_word_ids.take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_words(self, words: np.ndarray) -> Ragged:
        if len(self._recent) > _WORD_CACHE_SIZE:
            self._older, self._recent = self._recent, {}
        ids = pa.array(list(map(self._recent.get, words)), pa.binary())
        cache_misses = words[ids.is_null().to_numpy(zero_copy_only=False)]
        resolved_ids = np.array(list(map(self._older.get, cache_misses)), object)
        is_new = np.equal(resolved_ids, None)
        resolved_ids[is_new] = (
            self._encode_new(cache_misses[is_new])
            .to_binary()
            .to_numpy(zero_copy_only=False)
        )
        self._recent.update(zip(cache_misses, resolved_ids))
        ids = pc.replace_with_mask(
            ids, ids.is_null(), pa.array(resolved_ids, pa.binary())
        )
        return from_binary(ids, ID_TYPE)

    def _encode_new(self, words: np.ndarray) -> Ragged:
        """Encode uncached words in concatenated chunks, then split their ids by byte offset."""
        data, offsets = from_binary(pa.array(words, pa.binary()))
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        can_append = (data[offsets[:-1]] == ord(" ")) & _IS_VISIBLE_BYTE[second_bytes]
        can_append[::_WORDS_PER_CALL] = False
        chunks = pairwise([*np.flatnonzero(~can_append).tolist(), len(words)])
        ids, _ = self._encode_whole(
            [b"".join(words[start:end]).decode() for start, end in chunks]
        )
        return Ragged(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_whole(self, texts: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return Ragged(
            ids.values.to_numpy().astype(ID_TYPE),
            ids.offsets.to_numpy().astype(np.int64),
        )


class Decoder:
    """Decodes token ids to text, using a vectorized table lookup for byte-level BPE."""

    def __init__(self, tokenizer_json: str):
        self._spellings = _spellings(json.loads(tokenizer_json))
        self._tokenizer = (
            Tokenizer.from_str(tokenizer_json) if self._spellings is None else None
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of token ids. A list must not end partway through a character."""
        if self._spellings is None:
            id_lists = ids.to_arrow().to_pylist()
            texts = self._tokenizer.decode_batch(id_lists, skip_special_tokens=False)
            return pa.array(texts, pa.string())
        data, offsets = from_binary(self._spellings.take(ids.values))
        return Ragged(data, offsets[ids.bounds]).to_binary().cast(pa.string())


def broadcast_encoder(
    spark: SparkSession, vocabulary_path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return a callable that gives tasks a cached ``Encoder``.

    The file defaults to ``DEFAULT_VOCABULARY`` in the ``$TOKENIZER_DIR`` directory.
    """
    return broadcast_and_cache(spark, Encoder, _read_tokenizer_json(vocabulary_path))


def broadcast_decoder(
    spark: SparkSession, vocabulary_path: str | None = None
) -> Callable[[], Decoder]:
    """Like ``broadcast_encoder``, but the returned callable provides a ``Decoder``."""
    return broadcast_and_cache(spark, Decoder, _read_tokenizer_json(vocabulary_path))


def _read_tokenizer_json(vocabulary_path: str | None) -> str:
    path = vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Path(path).read_text(encoding="utf-8")


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, or None if this is not plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if config.get("normalizer") or any(
        pre_tokenizer.get(key) != expected[key] for key in expected
    ):
        return None
    vocabulary = config["model"]["vocab"]
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths


def _spellings(config: dict) -> pa.BinaryArray | None:
    """Return the raw bytes of each token, or None if this is not plain byte-level BPE.

    A byte-level vocabulary stores visible Latin-1 bytes as themselves and maps the remaining
    bytes, in order, to code points starting at U+0100.
    """
    lengths = _token_bytes(config)
    if lengths is None:
        return None
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    vocabulary = config["model"]["vocab"]
    joined_tokens = "".join(sorted(vocabulary, key=vocabulary.get))
    data = joined_tokens.translate(dict(enumerate(remapped_bytes, 0x100))).encode(
        "latin-1"
    )
    return Ragged(np.frombuffer(data, np.uint8), sizes_to_offsets(lengths)).to_binary()

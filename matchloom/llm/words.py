"""Vectorized word tokenization and shingling for batches of texts."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from matchloom.llm.batches import Ragged, sizes_to_offsets, from_binary, concat_ranges

SHINGLE_WORDS = 5

_SEPARATOR = " "
_ASCII_SIZE = 128
# Unicode character name prefixes of the scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "BOPOMOFO",
    "YI ",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
    "TAI ",
    "NEW TAI",
    "JAVANESE",
    "BALINESE",
)
_FIRST_UNSPACED_CODE_POINT = 0x0E00
# Odd-valued constants from the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def between_spaces(char: str) -> str:
    """Map ASCII whitespace to the separator and lowercase ASCII letters; keep anything else."""
    if char in " \t\n\x0b\x0c\r":
        return _SEPARATOR
    return char.lower() if char.isascii() else char


def letters_and_digits(char: str) -> str:
    """Lowercase Unicode letters, marks and digits; map anything else to the separator."""
    return char.lower()[0] if unicodedata.category(char)[0] in "LMN" else _SEPARATOR


class Words(NamedTuple):
    """A tokenized batch of texts."""

    # The code points of each text, followed by a newline.
    chars: Ragged
    # Start and end offsets of each word in the flattened ``chars``.
    starts: np.ndarray
    ends: np.ndarray
    # Each text's words, as indices into the vocabulary.
    codes: Ragged
    # The code points of each distinct word.
    vocabulary: Ragged

    def hashes(self) -> Ragged:
        """Return each text's words as 64-bit hashes."""
        word_bytes = self.vocabulary.to_binary().to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return Ragged(hashes[self.codes.values], self.codes.bounds)


def split_words(
    texts: pa.Array, normalize_char: Callable[[str], str], part_unspaced: bool = False
) -> Words:
    """Tokenize non-null texts; ``normalize_char`` returns a normalized character or a space."""
    chars = to_code_points([f"{text}\n" for text in texts.to_pylist()])
    normalized = translate(
        chars.values, lambda char: ord(normalize_char(char)), np.uint32
    )
    return words_from_code_points(chars, normalized, part_unspaced)


def words_from_code_points(
    chars: Ragged, normalized: np.ndarray, part_unspaced: bool = False
) -> Words:
    """Split the ``normalized`` code points into words on spaces.

    With ``part_unspaced``, each character of a script written without spaces is a separate word.
    """
    in_word = normalized != ord(_SEPARATOR)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    if part_unspaced and normalized.max(initial=0) >= _FIRST_UNSPACED_CODE_POINT:
        unspaced_mask = translate(normalized, _is_unspaced, bool)
        split_points = (
            np.flatnonzero(
                in_word[:-1] & in_word[1:] & (unspaced_mask[:-1] | unspaced_mask[1:])
            )
            + 1
        )
        boundaries = np.sort(np.concatenate([boundaries, split_points, split_points]))
    starts, ends = boundaries[::2], boundaries[1::2]
    encoded = (
        Ragged(normalized[in_word], sizes_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    codes = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, chars.bounds))
    return Words(chars, starts, ends, codes, from_binary(encoded.dictionary, np.uint32))


def _is_unspaced(char: str) -> bool:
    return unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)


def to_code_points(texts: list[str]) -> Ragged:
    joined = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return Ragged(joined, sizes_to_offsets([len(text) for text in texts]))


def from_code_points(words: Ragged) -> list[str]:
    """Decode lists of code points into strings."""
    joined = words.values.astype("<u4").tobytes().decode("utf-32-le")
    return list(Ragged(joined, words.bounds).lists())


def translate(
    chars: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``function`` to every code point via a lookup table, with one call per distinct value."""
    code_points = [
        *range(_ASCII_SIZE),
        *np.unique(chars[chars >= _ASCII_SIZE]).tolist(),
    ]
    lookup_table = np.zeros(code_points[-1] + 1, dtype)
    lookup_table[code_points] = [function(chr(code)) for code in code_points]
    return lookup_table.take(chars)


def shingles(word_hashes: Ragged, size: int = SHINGLE_WORDS) -> Ragged:
    """Hash each window of ``size`` word hashes. Shorter texts yield one shingle, empty ones none."""
    n_words = word_hashes.sizes
    n_shingles = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    # Zero-pad between texts so that a short text still fills one shingle.
    text_offsets = sizes_to_offsets(n_words + size - 1)
    padded = np.zeros(text_offsets[-1] + size, np.uint64)
    padded[concat_ranges(text_offsets[:-1], n_words)] = word_hashes.values
    window_hashes = np.zeros(text_offsets[-1], np.uint64)
    for offset in range(size):
        window_hashes *= _STEP
        window_hashes += padded[offset : offset + len(window_hashes)]
    hashes = window_hashes[concat_ranges(text_offsets[:-1], n_shingles)]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIXER
    return Ragged(hashes ^ (hashes >> np.uint64(32)), sizes_to_offsets(n_shingles))

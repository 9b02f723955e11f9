"""SimHash fingerprints of word windows, and an exact index for Hamming radius search."""

import numpy as np

from matchloom.llm.batches import Ragged, sizes_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class WindowHasher:
    """Computes the 64-bit SimHash of any window of word hashes in constant time.

    Stores a prefix sum for each bit, packed into 64-bit integers. Overflow between adjacent
    counters is harmless, because the difference over at most ``max_size`` words always fits.
    """

    def __init__(self, word_hashes: np.ndarray, max_size: int):
        self._counter = np.min_scalar_type(max_size)
        bits = np.unpackbits(word_hashes.view(np.uint8)).astype(
            self._counter, copy=False
        )
        packed = bits.view(np.uint64).reshape(
            len(word_hashes), 8 * self._counter.itemsize
        )
        self._sums = np.zeros((len(word_hashes) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._sums[1:])

    def sliding(self, size: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of ``size`` words."""
        return self._majority(self._sums[size:] - self._sums[:-size], size // 2)

    def of_runs(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._majority(
            self._sums[starts + sizes] - self._sums[starts], sizes[:, None] // 2
        )

    def _majority(self, counts: np.ndarray, threshold: np.ndarray | int) -> np.ndarray:
        return np.packbits(counts.view(self._counter) > threshold).view(np.uint64)


class HammingIndex:
    """Finds all fingerprints within Hamming distance ``radius`` of a probe.

    A matching pair differs by at most ``radius // 4`` bits in one of its four 16-bit blocks, so
    each block is indexed under every value within that distance (Norouzi, Punjani and Fleet,
    "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _NUM_BLOCKS
        )
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (sizes > 0, Ragged(entries, sizes_to_offsets(sizes).astype(np.int32)))
            )

    def near(self, probes: np.ndarray) -> np.ndarray:
        """Return matching pairs as a (2, n) array of probe indices and fingerprint indices.

        Pairs are not deduplicated: each appears once per matching block.
        """
        pairs = []
        for block, (is_occupied, (entries, offsets)) in zip(
            _split_into_blocks(probes), self._tables
        ):
            active_probes = np.flatnonzero(is_occupied.take(block))
            keys = block[active_probes].astype(np.int32)
            sizes = offsets[keys + 1] - offsets[keys]
            probe_idx = np.repeat(active_probes, sizes)
            entry_idx = entries[concat_ranges(offsets[keys], sizes)]
            is_match = (
                np.bitwise_count(probes[probe_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            pairs.append(np.stack([probe_idx[is_match], entry_idx[is_match]]))
        return np.concatenate(pairs, axis=1)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T

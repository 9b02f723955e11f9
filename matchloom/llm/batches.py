"""Pass texts to NumPy in size-bounded batches and return ragged arrays to Spark."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Approximate bytes of text a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 1 << 21

Built = TypeVar("Built")


class Ragged(NamedTuple):
    """A ragged array of flat values and offsets: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def lists(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], sizes_to_offsets(mask)[self.bounds])

    def take(self, indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def sorted(self) -> "Ragged":
        sorted_lists = Ragged(self.values.copy(), self.bounds)
        for values in sorted_lists.lists():
            values.sort()
        return sorted_lists

    def distinct(self) -> "Ragged":
        """Sort and deduplicate each list."""
        sorted_lists = self.sorted()
        is_first = run_start_mask(sorted_lists.values)
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        return sorted_lists.where(is_first)

    def sums(self) -> np.ndarray:
        """Sum each list of integers or booleans."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(non_empty), np.int64)
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=np.int64
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of each list as one binary value."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(array: pa.Array, dtype: np.dtype | type = np.uint8) -> Ragged:
    """View each string or binary value of ``array`` as a list of numbers."""
    binary = array.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def from_lists(lists: pa.ListArray, field: str | None = None) -> Ragged:
    """View non-null lists of numbers, or one ``field`` of lists of structs, as a ragged array."""
    values = lists.flatten().field(field) if field else lists.flatten()
    sizes = lists.value_lengths().to_numpy()
    return Ragged(values.to_numpy(zero_copy_only=False), sizes_to_offsets(sizes))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch non-null ``texts`` into slices of about ``max_bytes`` without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, max_total: int) -> Iterator[slice]:
    """Batch consecutive items into slices whose ``sizes`` sum to about ``max_total``."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // max_total)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func``, which returns one value per text, to ``sanitize_text(text)`` in batches."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch]) for batch in slice_texts(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_in_batches, data_type)(sanitize_text(text))


def broadcast_and_cache(
    spark: SparkSession, build: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Broadcast ``source``, whose size must be bounded, and return a getter for ``build(source)``.

    The result is built lazily and cached in the broadcast value, which workers reuse across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(state["source"])
        return state["built"]

    return get_or_build

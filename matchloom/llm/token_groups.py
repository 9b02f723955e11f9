"""Task-local operations for building, pruning and comparing groups of similar token sets."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchloom.llm.batches import Ragged, sizes_to_offsets, concat_ranges

GROUP_TYPE = """struct<ids: array<bigint>, copies: array<bigint>, sizes: array<bigint>,
    tokens: array<bigint>, places: array<int>, bounds: array<bigint>>"""
LINKS_SCHEMA = "doc_id bigint, root bigint, n_links bigint"


class TokenSet(NamedTuple):
    """A distinct token set, keyed by the minimum id of the ``copies`` documents that share it."""

    doc_id: int
    copies: int
    signature: int
    tokens: np.ndarray


class TokenGroup(NamedTuple):
    """Similar sets, stored as the sorted union of their tokens and each set's indices into it."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    def among(self, token_mask: np.ndarray) -> Ragged:
        """Filter each member's tokens by ``token_mask``, as indices into the selected tokens."""
        filtered = Ragged(self.places, self.bounds).where(token_mask[self.places])
        return Ragged(
            sizes_to_offsets(token_mask)[filtered.values].astype(np.int32),
            filtered.bounds,
        )


def read_group(cell: pa.StructScalar) -> TokenGroup:
    return TokenGroup(*(cell[name].values.to_numpy() for name in TokenGroup._fields))


def groups_to_arrow(groups: list[TokenGroup]) -> pa.StructArray:
    fields = [lists_to_arrow(list(field)) for field in zip(*groups)]
    return pa.StructArray.from_arrays(fields, TokenGroup._fields)


def lists_to_arrow(lists: list[np.ndarray]) -> pa.ListArray:
    return Ragged(
        np.concatenate(lists), sizes_to_offsets([len(values) for values in lists])
    ).to_arrow()


def build_groups(
    members: Iterable[TokenSet], max_members: int, max_tokens: int
) -> Iterator[TokenGroup]:
    """Batch sorted members by signature; a set larger than ``max_tokens`` gets its own group."""
    buffer: list[TokenSet] = []
    n_tokens = 0
    for member in members:
        if buffer and member.doc_id == buffer[-1].doc_id:
            continue
        is_full = (
            len(buffer) == max_members or n_tokens + len(member.tokens) > max_tokens
        )
        if buffer and (is_full or member.signature != buffer[0].signature):
            yield _build_group(buffer)
            buffer, n_tokens = [], 0
        buffer.append(member)
        n_tokens += len(member.tokens)
    if buffer:
        yield _build_group(buffer)


def prune_group(
    group: TokenGroup, shared_tokens: np.ndarray, frequencies: np.ndarray, percent: int
) -> tuple[TokenGroup, np.ndarray]:
    """Prune a group to the sorted ``shared_tokens`` found in other groups, and select its probes.

    Uses prefix filtering: with tokens ordered by ascending frequency, two linked sets must share
    a token in their prefixes of length ``size - min_overlap + 1``. The probes are the union of
    all members' prefixes.
    """
    is_shared = np.zeros(len(group.tokens), bool)
    is_shared[np.searchsorted(group.tokens, shared_tokens)] = True
    sets = group.among(is_shared)
    frequency_order = np.argsort(frequencies, kind="stable")
    ranks = Ragged(np.argsort(frequency_order)[sets.values], sets.bounds).sorted()
    min_overlap = -(-percent * group.sizes // 100)
    prefix_lengths = np.maximum(sets.sizes - min_overlap + 1, 0)
    probes = shared_tokens[
        frequency_order[
            np.unique(ranks.values[concat_ranges(sets.bounds[:-1], prefix_lengths)])
        ]
    ]
    return (
        group._replace(tokens=shared_tokens, places=sets.values, bounds=sets.bounds),
        probes,
    )


def links_within(group: TokenGroup, percent: int) -> np.ndarray:
    """Compare a group's members pairwise; see ``_summarize_links`` for the result format."""
    is_common = np.bincount(group.places, minlength=len(group.tokens)) > 1
    matrix = _incidence_matrix(group.among(is_common), is_common.sum())
    adjacency = _meets_jaccard_threshold(
        matrix @ matrix.T, group.sizes, group.sizes, percent
    )
    np.fill_diagonal(adjacency, False)
    return _summarize_links(adjacency, group.ids, group.copies)


def links_between(queries: TokenGroup, target: TokenGroup, percent: int) -> np.ndarray:
    """Compare two groups, skipping queries that overlap too little with ``target``'s token union.

    A query's overlap with the union is an upper bound on its overlap with any single member.
    """
    in_target = np.isin(queries.tokens, target.tokens, assume_unique=True)
    overlaps = queries.among(in_target)
    candidates = np.flatnonzero(100 * overlaps.sizes >= percent * queries.sizes)
    if not len(candidates):
        return np.zeros((0, 3), np.int64)
    members = target.among(np.isin(target.tokens, queries.tokens, assume_unique=True))
    n_tokens = in_target.sum()
    intersection_sizes = (
        _incidence_matrix(overlaps.take(candidates), n_tokens)
        @ _incidence_matrix(members, n_tokens).T
    )
    cross_links = _meets_jaccard_threshold(
        intersection_sizes, queries.sizes[candidates], target.sizes, percent
    )
    adjacency = np.zeros((sum(cross_links.shape),) * 2, bool)
    adjacency[: len(candidates), len(candidates) :] = cross_links
    return _summarize_links(
        adjacency | adjacency.T,
        np.concatenate([queries.ids[candidates], target.ids]),
        np.concatenate([queries.copies[candidates], target.copies]),
    )


def _build_group(members: list[TokenSet]) -> TokenGroup:
    ids, copies, _, sets = zip(*members)
    sizes = np.array([len(tokens) for tokens in sets])
    tokens, indices = np.unique(np.concatenate(sets), return_inverse=True)
    indices = indices.astype(np.int32)
    return TokenGroup(
        np.array(ids), np.array(copies), sizes, tokens, indices, sizes_to_offsets(sizes)
    )


def _incidence_matrix(sets: Ragged, n_tokens: int) -> np.ndarray:
    """Encode sets as rows of a binary matrix, using a float dtype wide enough for exact sums."""
    matrix = np.zeros(
        (len(sets.sizes), n_tokens), np.float32 if n_tokens < 1 << 24 else np.float64
    )
    matrix[sets.owners, sets.values] = 1
    return matrix


def _meets_jaccard_threshold(
    intersection_sizes: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    percent: int,
) -> np.ndarray:
    overlap = intersection_sizes.astype(np.int64)
    return 100 * overlap >= percent * (left_sizes[:, None] + right_sizes - overlap)


def _summarize_links(
    adjacency: np.ndarray, ids: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    """Return one row per linked set: its id, its component's minimum id and its linked doc count.

    This preserves connected components and link counts without materializing the pairs.
    """
    roots = ids
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = new_roots
    return np.column_stack([ids, roots, adjacency @ copies])[adjacency.any(axis=1)]

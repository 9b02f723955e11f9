"""Vectorized fuzzy term matching using a trie and Levenshtein automata."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from matchloom.llm.batches import Ragged, sizes_to_offsets

# A term with this suffix is a stem and is matched as a word prefix.
STEM_MARK = "…"
# In a query word, this matches any single character at zero edit cost.
WILDCARD = "*"

_WORDS_PER_WALK = 2_048
_NO_TERM = -1


class Matches(NamedTuple):
    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term or stem: 1 for 4-8 letters, 2 for 9 or more."""
    n_letters = len(term.removesuffix(STEM_MARK))
    return (n_letters >= 4) + (n_letters >= 9)


class Lexicon:
    """Finds the terms within ``allowed_edits`` of a word. An adjacent transposition is one edit.

    Edits near the root of a trie are expensive because they expand every branch. However, one half
    of a term always contains at most half of the edits, so a forward trie and a trie of reversed
    terms can both use a tighter edit limit in their first half (Mihov and Schulz, "Fast Approximate
    Search in Large Dictionaries", 2004). Stems can only be matched forwards, so their full edit
    limit applies at every position.
    """

    def __init__(self, terms: Sequence[str]):
        self._fuzzy = np.flatnonzero(
            [allowed_edits(term) > 0 and not term.endswith(STEM_MARK) for term in terms]
        )
        self._forward = _FuzzyTrie(terms, lambda edits: edits // 2)
        reversed_terms = [terms[index][::-1] for index in self._fuzzy]
        self._backward = _FuzzyTrie(reversed_terms, lambda edits: (edits - 1) // 2)

    def search(self, words: Ragged) -> Matches:
        """Return all matching (word, term) pairs for ``words``, given as code points."""
        reversed_words = Ragged(
            words.values[::-1].copy(), len(words.values) - words.bounds[::-1]
        )
        reversed_indices, terms, edits = self._backward.search(reversed_words)
        backward = [len(words.bounds) - 2 - reversed_indices, self._fuzzy[terms], edits]
        return Matches(
            *np.unique(np.hstack([self._forward.search(words), backward]), axis=1)
        )


class _FuzzyTrie:
    """A trie of terms that limits edits before each term's midpoint to ``max_prefix_edits``.

    A word's Levenshtein automaton accepts the strings within the edit limit. Its state after
    consuming some letters is the band of edit distances between those letters and the word's
    prefixes of similar length. The search traverses the trie and the automata together, and prunes
    a branch as soon as the state cannot accept any term in that subtree.
    """

    def __init__(self, terms: Sequence[str], max_prefix_edits: Callable[[int], int]):
        paths = [term.removesuffix(STEM_MARK) for term in terms]
        prefixes = {
            path[:length] for path in paths for length in range(1, len(path) + 1)
        }
        nodes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node for node, prefix in enumerate(nodes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in nodes[1:]], np.int64)
        n_children = np.bincount(parents, minlength=len(nodes))
        self._children = Ragged(np.arange(1, len(nodes)), sizes_to_offsets(n_children))
        self._letters = np.array(
            [0, *(ord(prefix[-1]) for prefix in nodes[1:])], np.uint32
        )
        self._whole_terms = np.full(len(nodes), _NO_TERM)
        self._stems = np.full(len(nodes), _NO_TERM)
        self._allowed = np.array([allowed_edits(term) for term in terms], np.int8)
        self._allowed_at = np.zeros(len(nodes), np.int8)
        for index, (term, path) in enumerate(zip(terms, paths)):
            (self._whole_terms if term == path else self._stems)[node_ids[path]] = index
            edits = allowed_edits(term)
            for depth in range(1, len(path) + 1):
                node = node_ids[path[:depth]]
                limit = (
                    max_prefix_edits(edits)
                    if term == path and 2 * depth < len(path)
                    else edits
                )
                self._allowed_at[node] = max(self._allowed_at[node], limit)
        self._reach = int(self._allowed.max(initial=0))
        self._depth = len(nodes[-1])

    def search(self, words: Ragged) -> Matches:
        matches = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(words.bounds) - 1, _WORDS_PER_WALK):
            batch = Ragged(
                words.values, words.bounds[start : start + _WORDS_PER_WALK + 1]
            )
            matches += [
                np.stack([idx + start, terms, edits])
                for idx, terms, edits in self._walk(batch)
            ]
        return Matches(*np.concatenate(matches, axis=1))

    def _walk(self, words: Ragged) -> Iterator[Matches]:
        """Traverse the trie breadth-first and yield the matches at each depth.

        Row ``j`` of a state is the edit distance to the word prefix of length
        ``depth + offsets[j]``.
        """
        offsets = np.arange(-self._reach, self._reach + 1)[:, None]
        cutoff = np.int8(self._reach + 1)
        lengths = words.sizes
        word = np.arange(len(lengths))
        node = np.zeros(len(lengths), np.int64)
        state = np.where((offsets >= 0) & (offsets <= lengths), offsets, cutoff).astype(
            np.int8
        )
        # Edit distances that apply if the next letter completes a transposition.
        swap_costs = np.full_like(state, cutoff)
        for depth in range(1, self._depth + 1):
            prefix_len = depth + np.arange(-self._reach - 1, self._reach + 2)[:, None]
            in_bounds = (prefix_len >= 1) & (prefix_len <= lengths[word])
            window = (
                words.values.take(words.bounds[word] + prefix_len - 1, mode="clip")
                * in_bounds
            )
            children = self._children.take(node)
            parent, node = children.owners, children.values
            prev_state, window, swap_costs = (
                matrix.take(parent, axis=1) for matrix in (state, window, swap_costs)
            )
            is_match = (window == self._letters[node]) | (window == ord(WILDCARD))
            state = np.minimum(
                prev_state + ~is_match[1:-1], swap_costs + cutoff * ~is_match[:-2]
            )
            state[:-1] = np.minimum(state[:-1], prev_state[1:] + 1)
            for row in range(1, len(state)):
                state[row] = np.minimum(state[row], state[row - 1] + 1)
            active = np.flatnonzero(state.min(axis=0) <= self._allowed_at[node])
            swap_costs = (prev_state + 1 + cutoff * ~is_match[2:]).take(active, axis=1)
            state = np.minimum(state.take(active, axis=1), cutoff)
            word, node = word[parent[active]], node[active]
            yield from self._accepted(word, node, state, lengths[word] - depth)

    def _accepted(
        self,
        word: np.ndarray,
        node: np.ndarray,
        state: np.ndarray,
        n_remaining: np.ndarray,
    ) -> Iterator[Matches]:
        stem_idx = np.flatnonzero(self._stems[node] != _NO_TERM)
        stems = self._stems[node[stem_idx]]
        edits = state[:, stem_idx].min(axis=0)
        within_limit = edits <= self._allowed[stems]
        yield Matches(
            word[stem_idx][within_limit], stems[within_limit], edits[within_limit]
        )
        term_idx = np.flatnonzero(
            (self._whole_terms[node] != _NO_TERM) & (abs(n_remaining) <= self._reach)
        )
        terms = self._whole_terms[node[term_idx]]
        edits = state[n_remaining[term_idx] + self._reach, term_idx]
        within_limit = edits <= self._allowed[terms]
        yield Matches(
            word[term_idx][within_limit], terms[within_limit], edits[within_limit]
        )

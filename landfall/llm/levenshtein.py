"""Fuzzy matching of words against a lexicon, using Levenshtein automata over a trie."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

MAX_EDITS = 2
# Every position in a word must fit in the automaton's state bitmask.
MAX_WORD_LENGTH = 30
MAX_TERM_LENGTH = MAX_WORD_LENGTH - MAX_EDITS
NO_TERM = -1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms get a lower limit to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else MAX_EDITS


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: int = NO_TERM
    edits: int = 0  # maximum edit distance allowed by any term in this subtree
    lengths: int = (
        0  # bit n is set if a word of length n could match a term in this subtree
    )


def _advance_states(
    states: np.ndarray, match_masks: np.ndarray, position_masks: np.ndarray
) -> np.ndarray:
    """Advance the automata by one character of a term.

    Bit i of `states[e]` is set if the first i characters of a word are within e edits of the current term prefix.
    """
    next_states = (states << 1) & match_masks
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states & position_masks


class Lexicon:
    """A trie of terms that supports lookup by edit distance."""

    def __init__(self, terms: Sequence[str]) -> None:
        self._allowed = list(map(allowed_edits, terms))
        self._alphabet = {
            char: index
            for index, char in enumerate(sorted(set("".join(terms))), start=1)
        }
        # Alphabet index by code point. Unknown characters map to 0, and the last entry covers all higher code points.
        self._numbers = np.zeros(ord(max(self._alphabet, default="\0")) + 2, np.int32)
        self._numbers[list(map(ord, self._alphabet))] = list(self._alphabet.values())
        self._root = _Node()
        for term_index, term in enumerate(terms):
            if not 0 < len(term) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"a term must have 1 to {MAX_TERM_LENGTH} characters: {term!r}"
                )
            node, edits = self._root, self._allowed[term_index]
            for char in term:
                node = node.children.setdefault(char, _Node())
                node.edits = max(node.edits, edits)
                node.lengths |= sum(
                    1 << length
                    for length in range(len(term) - edits, len(term) + edits + 1)
                )
            node.term = term_index

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest term and the edit distance for each word.

        The index is NO_TERM if no term is within its allowed edit distance. Ties go to the first term.
        All words traverse the trie together. A word is pruned from a branch once its automaton has no active states.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        eligible = np.flatnonzero(lengths <= MAX_WORD_LENGTH)
        code_points = (
            np.array(words, f"<U{MAX_WORD_LENGTH}")
            .view(np.uint32)
            .reshape(-1, MAX_WORD_LENGTH)
        )
        accept_masks = np.uint32(1 << np.minimum(lengths, MAX_WORD_LENGTH))
        position_masks = (accept_masks << 1) - 1

        # For each alphabet character and word, a bitmask of the 1-based positions where the character occurs.
        char_masks = np.zeros((len(self._alphabet) + 1, len(words)), np.uint32)
        for pos in range(lengths[eligible].max(initial=0)):
            indices = eligible[lengths[eligible] > pos]
            char_masks[
                self._numbers.take(code_points[indices, pos], mode="clip"), indices
            ] |= np.uint32(2 << pos)

        best_scores = np.full(len(words), (MAX_EDITS + 1) * len(self._allowed))
        initial_states = (
            np.uint32((2 << np.arange(MAX_EDITS + 1)) - 1)[:, None]
            & position_masks[eligible]
        )
        stack = [(self._root, eligible, initial_states)]
        while stack:
            parent, active, states = stack.pop()
            active_positions = position_masks[active]
            active_accept_masks = accept_masks[active]
            for char, node in parent.children.items():
                next_states = _advance_states(
                    states[: node.edits + 1],
                    char_masks[self._alphabet[char]].take(active),
                    active_positions,
                )
                viable = np.flatnonzero(
                    (next_states[-1] != 0) & (active_accept_masks & node.lengths != 0)
                )
                if not len(viable):
                    continue
                next_active = active[viable]
                next_states = next_states.take(viable, axis=1)
                stack.append((node, next_active, next_states))
                for edits in range(
                    self._allowed[node.term] + 1 if node.term != NO_TERM else 0
                ):
                    accepted = next_active[
                        next_states[edits] & accept_masks[next_active] != 0
                    ]
                    best_scores[accepted] = np.minimum(
                        best_scores[accepted], edits * len(self._allowed) + node.term
                    )
        edits, term_indices = np.divmod(best_scores, max(1, len(self._allowed)))
        return (
            np.where(
                best_scores < (MAX_EDITS + 1) * len(self._allowed),
                term_indices,
                NO_TERM,
            ),
            edits,
        )

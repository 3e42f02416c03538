"""A generalized suffix automaton: the minimal automaton that accepts every substring of a set of sequences."""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents substrings with the same set of end positions.

    These are the suffixes of the state's longest substring that are longer than any substring of its suffix link.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of `state` plus `symbol`, cloning the target if needed."""
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._exact_target(state, symbol)
        new_state = self._new_state(self.longest[state] + 1, ROOT, {})
        while state >= ROOT and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._exact_target(state, symbol)
        return new_state

    def stream(self, symbols: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching suffix after each symbol, capped at `limit` symbols."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(symbol, ROOT)
            if length < limit:
                length += state != ROOT
            elif max_lengths[suffix_links[state]] >= limit:
                state = suffix_links[state]
            yield state, length

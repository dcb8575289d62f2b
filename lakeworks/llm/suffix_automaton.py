"""A generalized suffix automaton (Blumer et al., 1987), which recognizes every substring of several sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings with the same end positions (endpos set).

    For each state, ``longest`` is the length of its longest substring, ``links`` is its suffix link, and ``ends``
    lists its end positions as ``(sequence index, exclusive stop)``.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self.moves: list[dict] = [{}]
        self.links: list[int | None] = [None]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT
            for stop, token in enumerate(sequence, 1):
                state = self.moves[state][token]
                self.ends[state].append((sequence_index, stop))
        for state in sorted(
            range(1, len(self.moves)), key=self.longest.__getitem__, reverse=True
        ):
            self.ends[self.links[state]] += self.ends[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest match ending at each token."""
        transitions = self.moves
        suffix_links = self.links
        max_lengths = self.longest
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield length, state

    def suffix_ends(self, state: int, length: int) -> list[tuple[int, int]]:
        """Return the end positions of every occurrence of the state's suffix of ``length`` tokens."""
        while self.longest[self.links[state]] >= length:
            state = self.links[state]
        return self.ends[state]

    def _add_state(self, max_length: int, suffix_link: int, transitions: dict) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self.moves[last]:
            return self._successor(last, token)
        new_state = self._add_state(self.longest[last] + 1, ROOT, {})
        state = last
        while state is not None and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state is not None:
            self.links[new_state] = self._successor(state, token)
        return new_state

    def _successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state is not None and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

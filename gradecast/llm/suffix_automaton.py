"""Generalized suffix automaton for finding word sequences that occur at least twice in passages.

The construction follows Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and
Analysis", 1987. The automaton has fewer than two states per word.
"""

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import numpy as np


class SuffixAutomaton:
    def __init__(self, passages: Iterable[Sequence[Hashable]]):
        self._moves: list[dict] = [{}]
        self._links, self._lengths = [-1], [0]
        prefix_states = []
        for passage, count in Counter(map(tuple, passages)).items():
            prefix_states += self._add(passage) * min(count, 2)
        # A state occurs once per prefix ending in it, and at least once per incoming suffix link.
        is_repeated = (
            np.bincount(
                [0, *prefix_states, *self._links[1:]], minlength=len(self._links)
            )
            > 1
        )
        lengths = np.array(self._lengths)
        self._repeated_lengths = np.where(
            is_repeated, lengths, lengths[self._links]
        ).tolist()

    def matching_statistics(self, words: Iterable[Hashable]) -> np.ndarray:
        """Return the length of the longest match ending at each word that the passages repeat."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        repeated_lengths = self._repeated_lengths
        state = 0
        match_length = 0
        statistics = []
        for word in words:
            while not (next_state := transitions[state].get(word, 0)) and state:
                state = suffix_links[state]
                match_length = lengths[state]
            state = next_state
            match_length = match_length + 1 if state else 0
            statistics.append(
                match_length
                if match_length < repeated_lengths[state]
                else repeated_lengths[state]
            )
        return np.array(statistics, np.int64)

    def repeated_spans(
        self, words: Iterable[Hashable], min_words: int
    ) -> list[tuple[int, int]]:
        """Return maximal spans covered by `min_words`-word sequences repeated in the passages."""
        lengths = self.matching_statistics(words)
        ends = np.flatnonzero(lengths >= min_words) + 1
        starts = ends - lengths[ends - 1]
        is_start = starts > np.append(-1, ends)[:-1]
        return list(
            zip(starts[is_start].tolist(), ends[np.roll(is_start, -1)].tolist())
        )

    def _add(self, passage: Sequence[Hashable]) -> list[int]:
        """Add a passage to the automaton and return the state of each of its prefixes."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        last, prefix_states = 0, []
        for word in passage:
            if word in transitions[last]:
                last = self._exact_successor(last, word)
            else:
                state, last = last, len(transitions)
                transitions.append({})
                suffix_links.append(0)
                lengths.append(lengths[state] + 1)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = suffix_links[state]
                if state >= 0:
                    suffix_links[last] = self._exact_successor(state, word)
            prefix_states.append(last)
        return prefix_states

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the successor on `word` that is one word longer than `state`, cloning if needed."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone

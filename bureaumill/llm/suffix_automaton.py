"""A generalized suffix automaton that tracks the first document containing each word sequence."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0
_NO_STATE = -1


class SuffixAutomaton(NamedTuple):
    """Accepts every contiguous word sequence in its passages (Blumer et al., 1985).

    Each list is indexed by state.
    """

    moves: list[dict]
    link: list[int]
    length: list[int]
    first_doc: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence]]) -> "SuffixAutomaton":
        """Build an automaton from (doc_id, words) pairs, which must be sorted by ``doc_id``."""
        automaton = cls([{}], [_NO_STATE], [0], [0])
        for doc_id, words in passages:
            automaton._add(doc_id, words)
        return automaton

    def matching_statistics(self, doc_id: int, words: Sequence) -> Iterator[int]:
        """Yield the length of the longest match with an earlier document ending at each word."""
        transitions, link, length, first_doc = self
        state = match_length = _ROOT
        for word in words:
            while (target := transitions[state].get(word)) is None or first_doc[
                target
            ] >= doc_id:
                if state == _ROOT:
                    break
                state = link[state]
                match_length = length[state]
            else:
                state = target
                match_length += 1
            yield match_length

    def repeated_spans(
        self, doc_id: int, words: Sequence, min_words: int
    ) -> list[tuple[int, int]]:
        """Return maximal (start, end) matches of at least ``min_words`` words. They may overlap."""
        match_lengths = enumerate(self.matching_statistics(doc_id, words), 1)
        return list(
            {
                end - size: end for end, size in match_lengths if size >= min_words
            }.items()
        )

    def _add(self, doc_id: int, words: Sequence) -> None:
        transitions, link, length, first_doc = self
        last = _ROOT
        for word in words:
            if word in transitions[last]:
                last = self._state_after(last, word)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            link.append(_ROOT)
            length.append(length[state] + 1)
            first_doc.append(doc_id)
            while state != _NO_STATE and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state != _NO_STATE:
                link[last] = self._state_after(state, word)

    def _state_after(self, state: int, word) -> int:
        """Return the state whose longest sequence is that of ``state`` followed by ``word``.

        Clones the transition's target if no such state exists yet.
        """
        transitions, link, length, first_doc = self
        target = transitions[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        first_doc.append(first_doc[target])
        link[target] = clone
        while state != _NO_STATE and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

"""Linear-time byte-pair encoding of a pre-tokenized piece, using backtracking instead of merging.

Two tokens are *compatible* if applying BPE to their concatenation yields the same two tokens.
Merges never cross the boundary between compatible tokens, regardless of context. A piece's encoding
is therefore its unique segmentation in which all adjacent tokens are compatible. It can be found
from left to right: try the longest token first, and backtrack when no token is compatible.

The same holds for every prefix of the piece, so the search visits each position at most once.

Pieces and tokens are bytes decoded as Latin-1, since the automaton only matches strings.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import cache, partial
from itertools import pairwise
from math import inf

import ahocorasick

# One step in a token's merge sequence: (rank of the next merge, first part, last part).
Stage = tuple[float, str, str]

_PAIR_CACHE_SIZE = 1 << 20


class BacktrackingEncoder:
    """Splits pieces into BPE tokens. The vocabulary must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[str, int]):
        self._ranks = ranks
        self._stages = cache(partial(merge_stages, ranks=ranks))
        self._followers: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs = 0
        self._max_size = max(map(len, ranks))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        # Map each automaton state (a trie prefix) to the longest token it starts with.
        self._longest = {"": ""}
        for token in sorted(ranks):
            self._automaton.add_word(token)
            for length in range(1, len(token)):
                self._longest.setdefault(
                    token[:length], self._longest[token[: length - 1]]
                )
            self._longest[token] = token
        self._shorter = {token: self._longest[token[:-1]] for token in ranks}

    def split(self, piece: str) -> list[str]:
        """Return the tokens produced by merging in rank order, breaking ties leftmost first.

        A piece already in the vocabulary is returned as one token, even if no merges produce it.
        """
        if piece in self._ranks:
            return [piece]
        # The empty token is a sentinel for both the start of the piece and exhausted candidates.
        tokens, position, length = [""], 0, len(piece)
        while position < length:
            lookahead = piece[position : position + self._max_size]
            token = self._longest[
                lookahead[: self._automaton.longest_prefix(lookahead)]
            ]
            while not (token and self.may_follow(tokens[-1], token)):
                if not token:
                    token = tokens.pop()
                    position -= len(token)
                token = self._shorter[token]
            tokens.append(token)
            position += len(token)
        return tokens[1:]

    def may_follow(self, left: str, right: str) -> bool:
        """Return whether two tokens are compatible, storing the result in a bounded cache."""
        is_compatible = self._followers[left].get(right)
        if is_compatible is None:
            self._pairs += 1
            if self._pairs % _PAIR_CACHE_SIZE == 0:
                self._followers.clear()
            is_compatible = self._followers[left][right] = self._replay(left, right)
        return is_compatible

    def _replay(self, left: str, right: str) -> bool:
        """Replay both tokens' merges by rank and check that no cross-boundary merge comes first."""
        right_stages = self._stages(right)
        is_reachable = right_stages[-1][1] == right
        if not (left and is_reachable):
            return is_reachable
        left_stages = self._stages(left)
        left_index = 0
        right_index = 0
        while True:
            left_rank, _, last_part = left_stages[left_index]
            right_rank, first_part, _ = right_stages[right_index]
            boundary_rank = self._ranks.get(last_part + first_part, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_index += 1
            elif left_rank < inf:
                left_index += 1
            else:
                return True


def merge_stages(token: str, ranks: Mapping[str, int]) -> list[Stage]:
    """Return the BPE merge stages for a token's bytes. The final stage has infinite rank."""
    parts, stages = list(token), []
    while True:
        pair_ranks = [
            ranks.get(first + second, inf) for first, second in pairwise(parts)
        ]
        min_rank = min(pair_ranks, default=inf)
        stages.append((min_rank, parts[0], parts[-1]))
        if min_rank == inf:
            return stages
        index = pair_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]

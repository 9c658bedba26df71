"""Batched unigram segmentation of pre-tokens, reusing computation across common prefixes."""

import math
from collections.abc import Mapping, Sequence
from os.path import commonprefix

WORD_START = "▁"

# An out-of-vocabulary character scores this much below the least likely piece.
UNKNOWN_PENALTY = 10.0

# Viterbi state after a prefix: its best score, token count and partial piece matches. Each match
# holds its vocabulary trie node and the best score and token count before the piece started.
Lattice = tuple[float, int, list[tuple[dict, float, int]]]

_SCORE_KEY = ""


class UnigramVocabulary:
    """Pieces with log probabilities. Unknown characters fall back to one token per UTF-8 byte."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        self._unknown = min(log_probabilities.values(), default=0.0) - UNKNOWN_PENALTY
        self._pieces: dict = {}
        for piece, score in log_probabilities.items():
            node = self._pieces
            for character in piece:
                node = node.setdefault(character, {})
            node[_SCORE_KEY] = score

    def segment(self, words: Sequence[str]) -> list[tuple[int, float]]:
        """Return the token count and log probability of each word's best segmentation.

        The words are inserted into a trie, and the forward pass runs once per edge.
        """
        root = _TrieNode(WORD_START)
        terminals = [root.insert(word) for word in words]
        stack = [(root, (0.0, 0, []))]
        while stack:
            node, lattice = stack.pop()
            lattice = self.forward(lattice, node.edge)
            node.best = lattice[1], lattice[0]
            stack += [(child, lattice) for child in node.children.values()]
        return [terminal.best for terminal in terminals]

    def forward(self, lattice: Lattice, characters: str) -> Lattice:
        """Extend the Viterbi forward pass, breaking ties in favor of the longer last piece."""
        score, n_tokens, matches = lattice
        for character in characters:
            best_score = -math.inf
            best_n_tokens = 0
            next_matches = []
            for node, prev_score, prev_n_tokens in (
                *matches,
                (self._pieces, score, n_tokens),
            ):
                if (node := node.get(character)) is not None:
                    next_matches.append((node, prev_score, prev_n_tokens))
                    if (
                        _SCORE_KEY in node
                        and prev_score + node[_SCORE_KEY] > best_score
                    ):
                        best_score = prev_score + node[_SCORE_KEY]
                        best_n_tokens = prev_n_tokens + 1
            if (
                node is None or _SCORE_KEY not in node
            ) and score + self._unknown > best_score:
                best_score = score + self._unknown
                best_n_tokens = n_tokens + len(character.encode())
            score = best_score
            n_tokens = best_n_tokens
            matches = next_matches
        return score, n_tokens, matches


class _TrieNode:
    """A radix trie node. Edges hold whole strings, so a very long word needs only one node."""

    __slots__ = ("edge", "children", "best")

    def __init__(self, edge: str):
        self.edge = edge
        self.children: dict[str, _TrieNode] = {}

    def insert(self, suffix: str) -> "_TrieNode":
        """Insert ``suffix`` below this node if it is missing, and return its terminal node."""
        node = self
        while suffix:
            child = node.children.get(suffix[0])
            if child is None:
                child = node.children[suffix[0]] = _TrieNode(suffix)
            elif not suffix.startswith(child.edge):
                branch = node.children[suffix[0]] = _TrieNode(
                    commonprefix([suffix, child.edge])
                )
                child.edge = child.edge[len(branch.edge) :]
                branch.children[child.edge[0]] = child
                child = branch
            node, suffix = child, suffix[len(child.edge) :]
        return node

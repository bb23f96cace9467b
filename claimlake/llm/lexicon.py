"""Fuzzy matching of words against a lexicon, using a Levenshtein automaton over a trie.

Each state maps the reachable trie nodes to the edit distance between the input read so far and the
node's prefix. States and transitions are computed lazily and cached, so a typical word costs one
lookup for each of its first few characters, regardless of the size of the lexicon.
"""

from collections.abc import Iterable
from typing import NamedTuple

# Minimum term lengths that allow one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 10)

# A term ending in this wildcard is a stem: it matches any longer word that starts with the stem,
# or with a prefix within its allowed edit distance.
SUFFIX_WILDCARD = "*"

MAX_CACHED_STATES = 50_000


class Match(NamedTuple):
    """A matched lexicon term and its edit distance (insertions, deletions and substitutions)."""

    edits: int
    term: str


def get_max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term.

    Short words and stems must match exactly, as they would otherwise give too many false positives.
    """
    return sum(
        len(term.removesuffix(SUFFIX_WILDCARD)) >= min_length
        for min_length in EDIT_LENGTH_THRESHOLDS
    )


class _TrieNode:
    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        # Wildcard node that any character transitions to after a complete stem.
        self.ending: _TrieNode | None = None
        # Maximum edit distance allowed by any term at or below this node.
        self.budget = 0


class _State(NamedTuple):
    edits: dict[_TrieNode, int]
    match: Match | None
    moves: dict[str, "_State | None"]


class FuzzyLexicon:
    """Finds the closest term to a word, within that term's maximum edit distance."""

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        self._root.budget = len(EDIT_LENGTH_THRESHOLDS)
        for term in terms:
            node = self._root
            max_edits = get_max_edit_distance(term)
            for char in term.removesuffix(SUFFIX_WILDCARD):
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(node.budget, max_edits)
            if term.endswith(SUFFIX_WILDCARD):
                node.ending = _TrieNode()
                node = node.ending
                node.ending, node.budget = node, max_edits
            node.term = term
        self._forget()

    def match(self, word: str) -> Match | None:
        """Return the closest term, breaking ties by sort order, or None if none is close enough."""
        if len(self._states) > MAX_CACHED_STATES:
            self._forget()
        state = self._start
        for char in word:
            try:
                state = state.moves[char]
            except KeyError:
                state = state.moves.setdefault(char, self._read(state, char))
            if state is None:
                return None
        return state.match

    def _forget(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _read(self, state: _State, char: str) -> _State | None:
        frontier = []
        for node, edits in state.edits.items():
            if edits < node.budget:
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
            if char in node.children:
                frontier.append((node.children[char], edits))
            if node.ending:
                frontier.append((node.ending, edits))
        return self._state(frontier)

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _State | None:
        """Return the state for these nodes and all nodes reachable by skipping term characters."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits <= node.budget and edits < min_edits.get(node, edits + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        if not min_edits:
            return None
        key = frozenset(min_edits.items())
        if key not in self._states:
            candidates = (
                Match(edits, node.term)
                for node, edits in min_edits.items()
                if node.term
            )
            match = min(
                (m for m in candidates if m.edits <= get_max_edit_distance(m.term)),
                default=None,
            )
            self._states[key] = _State(min_edits, match, {})
        return self._states[key]

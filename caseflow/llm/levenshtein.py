"""Fuzzy matching of words against a lexicon by bounded edit distance.

The terms' Levenshtein automata (Schulz and Mihov, "Fast String Correction with Levenshtein Automata",
2002) are intersected with the lexicon's trie, so terms with a common prefix share states. A state
is the set of trie nodes reachable from the input so far, each with its minimum edit distance.
States are built lazily and cached; after that, matching a word costs one lookup per character,
regardless of lexicon size.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Bounds a matcher's memory use: above this size, the state cache is cleared and rebuilt on demand.
MAX_CACHED_STATES = 50_000


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node, with the largest edit distance allowed by any term that has its prefix."""

    budget: int = 0
    term: str | None = None
    children: dict[str, "_Node"] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class _State:
    reached: frozenset[tuple[_Node, int]]
    matches: tuple[tuple[str, int], ...]
    moves: dict[str, "_State"] = field(default_factory=dict)


class FuzzyMatcher:
    """Matches words against terms, each with its own maximum number of insertions, deletions and substitutions."""

    def __init__(self, budgets: Mapping[str, int]):
        self._budgets = dict(budgets)
        self._root = _Node(max(budgets.values(), default=0))
        for term, max_edits in budgets.items():
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _Node())
                node.budget = max(node.budget, max_edits)
            node.term = term
        self._forget()

    def matches(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return ``(term, distance)`` for every term within its maximum edit distance of ``word``."""
        if len(self._states) > MAX_CACHED_STATES:
            self._forget()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reached:
                break
        return state.matches

    def _forget(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _State, char: str) -> _State:
        successors = []
        for node, edits in state.reached:
            successors.append((node, edits + 1))
            successors.extend(
                (child, edits + (expected != char))
                for expected, child in node.children.items()
            )
        state.moves[char] = self._state(successors)
        return state.moves[char]

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for ``frontier`` and all nodes reachable from it by deletions (epsilon closure)."""
        min_edits: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier.extend((child, edits + 1) for child in node.children.values())
        reached = frozenset(min_edits.items())
        if reached not in self._states:
            matches = [
                (node.term, edits)
                for node, edits in reached
                if node.term and edits <= self._budgets[node.term]
            ]
            self._states[reached] = _State(reached, tuple(sorted(matches)))
        return self._states[reached]

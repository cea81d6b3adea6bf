"""Finding the words of a lexicon in running text, misspellings included.

The lexicon is a trie. A Levenshtein automaton runs over it: a state is the
set of trie nodes that the letters read so far can lead to with few errors.
States and their transitions are worked out when first needed and kept.
"""

from __future__ import annotations


class LexiconAutomaton:
    """Matches whole words, or word beginnings for terms that end in ``*``.

    Terms of at least ``fuzzy_from`` letters also match with one letter
    added, left out or replaced.
    """

    def __init__(self, terms: list[str], fuzzy_from: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.word_at: dict[int, int] = {}
        self.stem_at: dict[int, int] = {}
        self.fuzzy = [len(term.rstrip("*")) >= fuzzy_from for term in terms]
        for number, term in enumerate(terms):
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stem_at if term.endswith("*") else self.word_at)[node] = number
        self.ids: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.stem: list[tuple[int, int] | None] = []
        self.word: list[tuple[int, int] | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        closed = reached | {(child, 1) for node, errors in reached if not errors for child in self.children[node].values()}
        exact = {node for node, errors in closed if not errors}
        key = frozenset((node, errors) for node, errors in closed if not errors or node not in exact)
        if key not in self.ids:
            self.ids[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.stem.append(self._accepted(key, self.stem_at))
            self.word.append(self._accepted(key, self.word_at))
        return self.ids[key]

    def _accepted(self, state: frozenset, ends: dict[int, int]) -> tuple[int, int] | None:
        found = [(errors, ends[node]) for node, errors in state if node in ends and (not errors or self.fuzzy[ends[node]])]
        return min(found, default=None)

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, errors in self.sets[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], errors))
            if not errors:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values())
        self.steps[state][letter] = following = self._state(reached) if reached else -1
        return following

    def match(self, word: str) -> tuple[int, int] | None:
        """(errors, term number) of the closest term, or None."""
        state, best = self.start, None
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return best
            if self.stem[state] and (best is None or self.stem[state] < best):
                best = self.stem[state]
                if not best[0]:
                    return best
        return min((x for x in (best, self.word[state]) if x), default=None)

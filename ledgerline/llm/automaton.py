"""Suffix automaton over sequences of numbered words."""

from __future__ import annotations


class SuffixAutomaton:
    """Knows every run of words in the sequences added to it."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def extend(self, last: int, word: int) -> int:
        """Append ``word`` to the sequence that ends in state ``last`` (0: a new one); its new last state."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        made = -1
        if known is None:
            made = self._state(self.length[last] + 1, {}, 0)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = made
                last = self.link[last]
            if last < 0:
                return made
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                self.link[made] = known
                return made
        copy = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        if made < 0:
            return copy
        self.link[made] = copy
        return made

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """State and length of the longest match that ends with ``word``, after the one given."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        state = self.next[state].get(word, 0)
        return state, matched + 1 if state else 0

"""A word-level suffix automaton (Blumer et al. 1985) that tracks the first occurrence of each substring."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as four parallel lists indexed by state. State 0 is the initial state.

    `moves` holds the transitions, `links` the suffix links, `lengths` the length of each state's longest substring,
    and `first_ends` the corpus position where that substring's first occurrence ends.
    """

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[bytes]]]) -> "SuffixAutomaton":
        """Build an automaton from passages, given as (corpus start position, words) pairs in corpus order."""
        moves = [{}]
        links = [-1]
        lengths = [0]
        first_ends = [0]
        last = 0
        for start, words in passages:
            # None is a sentinel that equals no word, so matches cannot cross passage boundaries.
            for position, word in enumerate([*words, None], start):
                state, last = last, len(moves)
                moves.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_ends.append(position)
                while (
                    state >= 0
                    and (target := moves[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(moves)
                moves.append(moves[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_ends.append(first_ends[target])
                links[target] = links[last] = clone
                while state >= 0 and moves[state][word] == target:
                    moves[state][word] = clone
                    state = links[state]
        return cls(moves, links, lengths, first_ends)

    def seen_before(
        self, start: int, words: Sequence[bytes], window: int
    ) -> list[bool]:
        """Return whether each sliding window of the passage at corpus position `start` occurs earlier in the index.

        Computes matching statistics in one pass: the longest indexed substring ending at each word. Each match is
        truncated to the window length, since a shorter substring may have an earlier first occurrence.
        """
        moves, links, lengths, first_ends = self
        state, match_length, is_duplicate = 0, 0, []
        for position, word in enumerate(words, start):
            while (target := moves[state].get(word)) is None and state:
                state = links[state]
                match_length = lengths[state]
            state, match_length = (target, match_length + 1) if target else (0, 0)
            if match_length < window:
                is_duplicate.append(False)
                continue
            while lengths[links[state]] >= window:
                state = links[state]
            is_duplicate.append(first_ends[state] < position)
        return is_duplicate[window - 1 :]

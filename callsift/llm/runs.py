"""Find the runs (maximal repetitions) of a sequence by merging suffixes in order of decreasing common prefix length.

Adjacent suffix array entries form edges, weighted by their longest common prefix (LCP). Processing edges in descending
order, as in Kruskal's algorithm, merges any two positions exactly at their LCP. Each equivalence class keeps its
positions sorted. If two become adjacent and their distance is at most their LCP, the text repeats with that distance as
its smallest period: a smaller period would already have put another position between them. The only such pair that
cannot be extended left starts the run, and its LCP determines where the run ends.
"""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np

_CHUNK_POSITIONS = 1024


def find_runs(symbols: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for runs of at least two periods and `min_length` symbols, sorted by start."""
    if not len(symbols):
        return []
    # Unique sentinels at both ends avoid bounds checks.
    symbols = np.concatenate([[symbols.min() - 1], symbols, [symbols.min() - 2]])
    suffix_array, lcp_array = build_suffix_array(symbols)
    # The LCP of a run and its one-period shift is its length minus one period, which is at least half its length.
    edges = _filter_left_diverse_edges(
        np.flatnonzero(2 * lcp_array >= max(min_length, 2)), symbols[suffix_array - 1]
    )
    edges = edges[np.argsort(-lcp_array[edges], kind="stable")]
    # Memoryviews yield Python ints lazily; lists would use five times the memory.
    classes = _SuffixClasses(len(symbols))
    text = symbols.data
    runs = []
    for suffix, next_suffix, lcp in zip(
        suffix_array[edges].data, suffix_array[edges + 1].data, lcp_array[edges].data
    ):
        for left, right in classes.unite(suffix, next_suffix):
            period = right - left
            if (
                text[left - 1] != text[right - 1]
                and period <= lcp
                and lcp + period >= min_length
            ):
                runs.append((left - 1, lcp + period, period))
    return sorted(runs, key=itemgetter(0, 2))


def _filter_left_diverse_edges(edges: np.ndarray, preceding: np.ndarray) -> np.ndarray:
    """Keep the edges whose final class is left-diverse, i.e. its suffixes are not all preceded by the same symbol.

    Consecutive edges end up in one class, and classes are independent. If all suffixes have the same preceding symbol,
    every pair can be extended left, so none starts a run. This prunes all but one class of a repeated passage.
    """
    class_ids = np.cumsum(np.diff(edges, prepend=-2) > 1)
    is_diverse = np.bincount(class_ids, preceding[edges] != preceding[edges + 1]) > 0
    return edges[is_diverse[class_ids]]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP of each suffix with the next. The last symbol must be unique.

    Uses prefix doubling until all ranks are distinct, then computes the LCPs from the ranks by binary lifting.
    """
    ranks, keys = [], symbols
    while True:
        distinct, rank = np.unique(keys, return_inverse=True)
        if len(distinct) == len(symbols):
            break
        keys = rank * len(distinct) + np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank.astype(np.int32))
    suffix_array = np.argsort(rank)
    lcp_array = np.zeros(len(symbols) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp_array += (
            rank[suffix_array[:-1] + lcp_array] == rank[suffix_array[1:] + lcp_array]
        ) * (1 << level)
    return suffix_array, lcp_array


class _SuffixClasses:
    """Union-find over positions. Non-singleton classes store their positions in sorted chunks to keep inserts cheap."""

    def __init__(self, n_positions: int) -> None:
        self._parents = np.arange(n_positions).data
        self._sizes = np.ones(n_positions, np.int64).data
        self._chunks: dict[int, list[list[int]]] = {}

    def unite(self, one: int, other: int) -> Iterator[tuple[int, int]]:
        """Merge the smaller class into the larger and yield the pairs of positions that become adjacent."""
        small, large = self._root(one), self._root(other)
        if self._sizes[small] > self._sizes[large]:
            small, large = large, small
        self._parents[small] = large
        self._sizes[large] += self._sizes[small]
        moved = (
            list(chain.from_iterable(self._chunks.pop(small)))
            if small in self._chunks
            else [small]
        )
        chunks = self._chunks.setdefault(large, [[large]])
        for i, position in enumerate(moved):
            predecessor, successor = _insert_position(chunks, position)
            if predecessor is not None and predecessor != moved[i - 1]:
                yield predecessor, position
            if successor is not None and (
                i + 1 == len(moved) or successor < moved[i + 1]
            ):
                yield position, successor

    def _root(self, position: int) -> int:
        parents = self._parents
        while parents[position] != position:
            parents[position] = position = parents[parents[position]]
        return position


def _insert_position(
    chunks: list[list[int]], position: int
) -> tuple[int | None, int | None]:
    """Insert a position into the sorted chunks and return its predecessor and successor."""
    chunk_index = bisect_right(chunks, position, 1, key=itemgetter(0)) - 1
    chunk = chunks[chunk_index]
    offset = bisect_right(chunk, position)
    predecessor = chunk[offset - 1] if offset else None
    successor = (
        chunk[offset]
        if offset < len(chunk)
        else chunks[chunk_index + 1][0] if chunk_index + 1 < len(chunks) else None
    )
    chunk.insert(offset, position)
    if len(chunk) == 2 * _CHUNK_POSITIONS:
        chunks[chunk_index : chunk_index + 1] = (
            chunk[:_CHUNK_POSITIONS],
            chunk[_CHUNK_POSITIONS:],
        )
    return predecessor, successor

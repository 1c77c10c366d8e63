"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from lastro.llm.batches import counts_to_offsets
from lastro.llm.words import RollingHash

Match = tuple[int, int, int]


class _TokenSequence:
    """A sequence of token hashes with a mask marking the tokens already covered by a tile."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.marked = np.zeros(len(values), bool)
        self._running = RollingHash(values)

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indexes and hashes of the windows that contain no marked token."""
        marked_prefix_sums = counts_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[width:] == marked_prefix_sums[:-width]
        )
        return starts, self._running(starts, width)


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Match]:
    """Tile `pattern` with substrings of `text`, returning (pattern start, text start, length).

    Repeatedly marks the longest common run of unmarked tokens as a tile, down to `min_match`
    tokens. Ties are broken by earliest position in the pattern, then in the text. Tiles never
    overlap and may match in any order. The search starts with long windows and halves their width.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    tiles = []
    width = min(len(pattern), len(text))
    while width >= min_match:
        match_heap = sorted(_find_maximal_matches(pattern_seq, text_seq, width))
        while match_heap:
            neg_length, p, t = heapq.heappop(match_heap)
            pattern_span = slice(p, p - neg_length)
            text_span = slice(t, t - neg_length)
            unmarked = ~(pattern_seq.marked[pattern_span] | text_seq.marked[text_span])
            if unmarked.all():
                pattern_seq.marked[pattern_span] = text_seq.marked[text_span] = True
                tiles.append((p, t, -neg_length))
            elif unmarked.any():
                edges = np.flatnonzero(
                    np.diff(unmarked, prepend=False, append=False)
                ).tolist()
                for start, end in zip(edges[::2], edges[1::2]):
                    if end - start >= width:
                        heapq.heappush(match_heap, (start - end, p + start, t + start))
        width = (
            max(width // 2, min_match)
            if width > min_match and not pattern_seq.marked.all()
            else 0
        )
    return sorted(tiles)


def _find_maximal_matches(
    pattern_seq: _TokenSequence, text_seq: _TokenSequence, width: int
) -> Iterator[Match]:
    """Yield (-length, pattern start, text start) for unmarked matches of `width` tokens or more."""
    pattern_starts, pattern_hashes = pattern_seq.free_windows(width)
    text_starts, text_hashes = text_seq.free_windows(width)
    order = np.argsort(text_hashes)
    lows, highs = (
        np.searchsorted(text_hashes, pattern_hashes, side, order)
        for side in ("left", "right")
    )
    for i in np.flatnonzero(lows < highs):
        p = int(pattern_starts[i])
        candidates = text_starts[order[lows[i] : highs[i]]]
        if p and not pattern_seq.marked[p - 1]:
            prev_idx = candidates - 1
            extends_left = ~text_seq.marked[prev_idx] & (
                text_seq.values[prev_idx] == pattern_seq.values[p - 1]
            )
            candidates = candidates[(candidates == 0) | ~extends_left]
        for t in candidates.tolist():
            max_length = min(len(pattern_seq.values) - p, len(text_seq.values) - t)
            pattern_span = slice(p, p + max_length)
            text_span = slice(t, t + max_length)
            stop_mask = (
                pattern_seq.values[pattern_span] != text_seq.values[text_span]
            ) | pattern_seq.marked[pattern_span]
            stop_mask |= text_seq.marked[text_span]
            length = int(stop_mask.argmax()) if stop_mask.any() else max_length
            if length >= width:
                yield -length, p, t

"""Sum-of-squares algorithm for online bin packing (Csirik et al., 2006).

Let N(h) be the number of open windows (bins) at fill level h. Each piece is placed to minimize the sum of
N(h)^2 over all levels. This keeps many different gap sizes available, so later pieces often fit exactly.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

ID_BYTES = 4


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[ID_BYTES * start : ID_BYTES * stop],
        )


def choose_fill_level(counts: np.ndarray, length: int) -> int:
    """Return the fill level of the best window for a piece, or 0 to open a new one. Ties go to the fullest.

    ``counts`` holds the number of open windows per level, from empty to full. Both end entries are always 0.
    """
    max_level = len(counts) - 1 - length
    eligible_counts = counts[: max_level + 1]
    cost_delta = np.where(
        eligible_counts > 0,
        2 * (counts[length:] - eligible_counts) + 2,
        np.iinfo(counts.dtype).max,
    )
    cost_delta[0] = 2 * counts[length] + 1
    cost_delta[max_level] -= 1
    return max_level - int(cost_delta[::-1].argmin())


def pack(
    documents: Iterable[Piece], capacity: int, max_open: int, least_gap: int
) -> Iterator[list[Piece]]:
    """Pack documents into windows of at most ``capacity`` tokens, yielding each as soon as it is complete."""
    counts = np.zeros(capacity + 1, np.int32)
    open_windows = defaultdict(list)
    n_open = 0
    for document in documents:
        for start in range(0, document.length, capacity):
            piece = document.part(start, start + capacity)
            level = choose_fill_level(counts, piece.length)
            window = open_windows[level].pop() if level else []
            window.append(piece)
            if level:
                counts[level] -= 1
                n_open -= 1
            level += piece.length
            if level == capacity:
                yield window
            else:
                open_windows[level].append(window)
                counts[level] += 1
                n_open += 1
        if n_open >= max_open:
            yield from _flush_open_windows(open_windows, capacity, least_gap)
            counts[:], open_windows, n_open = 0, defaultdict(list), 0
    yield from _flush_open_windows(open_windows, capacity, least_gap)


def _flush_open_windows(
    open_windows: dict[int, list[list[Piece]]], capacity: int, least_gap: int
) -> Iterator[list[Piece]]:
    """Flush all open windows, splitting the emptiest to fill gaps of at least ``least_gap`` in the others."""
    windows = deque(
        (level, window)
        for level in sorted(open_windows, reverse=True)
        for window in open_windows[level]
    )
    filler_pieces = []
    while windows:
        level, window = windows.popleft()
        while (gap := capacity - level) >= least_gap and (filler_pieces or windows):
            filler_pieces = filler_pieces or windows.pop()[1]
            piece = filler_pieces.pop()
            if piece.length > gap:
                filler_pieces.append(piece.part(gap, piece.length))
            window.append(piece.part(0, gap))
            level += window[-1].length
        yield window
    if filler_pieces:
        yield filler_pieces

"""Simple-8b coding of integers: each 64-bit word packs as many ids as fit its 60 payload bits.

The top four bits of a word select how many ids it holds and how wide each is.
Ids are coded in blocks of ``BLOCK``; the word offset of every block is kept, so
a reader can decode any block alone. All blocks are coded and decoded side by
side with numpy. An id of more than 60 bits is an escape: its word holds the
id's place in a table of full values.
"""

from __future__ import annotations

import numpy as np

# Ids in a word and bits of each id, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = len(COUNTS) - 1
BLOCK = 512


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For ids in rows of a block, the selector of a word that would begin at each id."""
    limits = (np.uint64(1) << WIDTHS[:ESCAPE].astype(np.uint64)) - np.uint64(1)
    need = np.searchsorted(limits, ids).astype(np.uint8)
    columns = ids.shape[1]
    best = np.full(ids.shape, ESCAPE, np.uint8)
    widest, reach = np.pad(need, ((0, 0), (0, int(COUNTS[0])))), 1
    for selector in range(ESCAPE - 1, -1, -1):
        step = int(COUNTS[selector])
        while reach < step:  # the widest need of the next `step` ids
            more = min(reach, step - reach)
            widest[:, :-more] = np.maximum(widest[:, :-more], widest[:, more:])
            reach += more
        best[widest[:, :columns] <= selector] = selector
    return best


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words, blocks, escapes``: packed words, the first word of each block, and escaped values."""
    ids = np.asarray(ids, np.uint64)
    blocks = -(-len(ids) // BLOCK)
    grid = np.zeros((blocks, BLOCK), np.uint64)
    grid.reshape(-1)[:len(ids)] = ids
    best = _selectors(grid)
    chosen = np.full(grid.shape, 255, np.uint8)
    row, at = np.arange(blocks), np.zeros(blocks, np.int64)
    sizes = np.minimum(BLOCK, len(ids) - row * BLOCK)
    while len(row):
        selector = best[row, at]
        chosen[row, at] = selector
        at += COUNTS[selector]
        going = at < sizes[row]
        row, at = row[going], at[going]
    starts = np.flatnonzero(chosen.reshape(-1) != 255)
    selectors = chosen.reshape(-1)[starts]
    # Ids past the end of a block pad its last word; they are read as zero.
    padded = np.pad(grid, ((0, 0), (0, int(COUNTS[0])))).reshape(-1)
    places = starts + starts // BLOCK * int(COUNTS[0])
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in range(ESCAPE):
        mine = np.flatnonzero(selectors == selector)
        value = words[mine]
        for k in range(COUNTS[selector] if len(mine) else 0):
            value |= padded[places[mine] + k] << np.uint64(k * WIDTHS[selector])
        words[mine] = value
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(starts, np.arange(blocks) * BLOCK), padded[places[escaped]]


def unpack(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids that :func:`pack` coded; takes a run of blocks as well as all of them."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(COUNTS[selectors])])
    loose = np.zeros(ends[-1] + BLOCK, np.uint64)
    for selector in range(ESCAPE + 1):
        mine = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        mask = np.uint64((1 << width) - 1)
        for k in range(COUNTS[selector] if len(mine) else 0):
            value = (words[mine] >> np.uint64(k * width)) & mask
            loose[ends[mine] + k] = escapes[value.astype(np.int64)] if selector == ESCAPE else value
    return loose[(ends[blocks][:, None] + np.arange(BLOCK)).reshape(-1)[:size]]

"""Simple-8b coding of token ids: each 64-bit word holds as many ids as fit at one width.

The top four bits of a word select how many ids it packs and at which width.
Ids are coded in blocks that start on a new word; the word at which each block
starts is kept beside the words, so all blocks decode at once or any one alone.
An id wider than 60 bits takes a word that points into a list of escaped ids.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024

#: Ids per word and bits per id, by selector; selector 0 is the escape.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BITS = np.array([60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])

_ROW = BLOCK + int(COUNTS.max())


def _selectors(width: np.ndarray) -> np.ndarray:
    """At each position, the selector that packs most of the ids from there on; blocks lie a word's ids apart."""
    best = (width <= 60).astype(np.uint8)
    widest, reach = width.copy(), 1
    for selector in range(2, len(COUNTS)):
        while reach < COUNTS[selector]:
            step = min(reach, COUNTS[selector] - reach)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        best += widest <= BITS[selector]  # what fits more ids fits fewer as well
    return best


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the word at which each block starts, and the escaped ids."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64)
    rows = -(-n // BLOCK)
    flat = np.zeros(rows * BLOCK, np.uint64)
    flat[:n] = ids
    # The exponent of the id as a float: rounding can only widen ids of over 53 bits.
    width = np.maximum((flat.astype(np.float64).view(np.int64) >> 52) - 1022, 0).astype(np.uint8)
    escaped = np.flatnonzero(width > 60)
    escapes = flat[escaped]
    flat[escaped] = np.arange(len(escaped), dtype=np.uint64)
    pad = ((0, 0), (0, _ROW - BLOCK))
    flat = np.pad(flat.reshape(rows, BLOCK), pad).ravel()
    selector = _selectors(np.pad(width.reshape(rows, BLOCK), pad).ravel())

    # All blocks advance together, a word at a time.
    begin = np.arange(rows) * _ROW
    end = begin + np.minimum(BLOCK, n - np.arange(rows) * BLOCK)
    head, heads = begin.copy(), []
    while (open_ := head < end).any():
        heads.append(np.where(open_, head, -1))
        head = np.where(open_, head + COUNTS[selector[head]], head)
    heads = np.stack(heads, axis=1)
    used = heads >= 0
    starts = np.cumsum(used.sum(axis=1)) - used.sum(axis=1)
    at = heads[used]
    chosen = selector[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen).tolist():
        where = np.flatnonzero(chosen == s)
        lane = np.arange(COUNTS[s])
        words[where] |= np.bitwise_or.reduce(flat[at[where][:, None] + lane] << (lane * BITS[s]).astype(np.uint64), axis=1)
    return words, starts.astype(np.int32), escapes


def unpack(words: np.ndarray, starts: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` has coded."""
    if not n:
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    per_block = np.diff(np.append(starts, len(words)))
    at = before + np.repeat(np.arange(len(starts)) * _ROW - before[starts], per_block)
    out = np.zeros(len(starts) * _ROW, np.uint64)
    for s in np.unique(selector).tolist():
        where = np.flatnonzero(selector == s)
        lane = np.arange(COUNTS[s])
        ids = words[where][:, None] >> (lane * BITS[s]).astype(np.uint64) & np.uint64((1 << int(BITS[s])) - 1)
        out[at[where][:, None] + lane] = escapes[ids.astype(np.int64)] if s == 0 else ids
    return out.reshape(-1, _ROW)[:, :BLOCK].ravel()[:n]

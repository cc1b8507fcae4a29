"""Suffix arrays by induced sorting, and permuted common prefixes, on whole NumPy arrays."""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it. The last symbol is the smallest."""
    change = np.sign(text[1:].astype(np.int16) - text[:-1].astype(np.int16))
    following = np.where(change != 0, np.arange(len(change), dtype=np.int32), np.int32(len(change)))
    following = np.minimum.accumulate(following[::-1])[::-1]
    return np.append(np.append(change, 1)[following] > 0, True)


def _name_pieces(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ranks of the pieces between neighbouring ``starts``, both ends included. The kind of a
    suffix is part of its symbol, so no piece is a prefix of another."""
    symbols = np.concatenate([(text.astype(np.uint64) << np.uint64(1) | smaller) + np.uint64(1), np.zeros(6, np.uint64)])
    lengths = np.diff(np.append(starts, len(text) - 1)) + 1
    rank = np.zeros(len(starts), np.int64)
    todo, offset = np.arange(len(starts)), 0
    while len(todo):
        word = np.zeros(len(todo), np.uint64)
        at = np.minimum(starts[todo] + offset, len(text))
        left = lengths[todo] - offset
        for i in range(6):  # six symbols of ten bits
            word = word << np.uint64(10) | np.where(i < left, symbols[np.minimum(at + i, len(text))], np.uint64(0))
        order = np.lexsort((word, rank[todo]))
        a, b = rank[todo][order], word[order]
        first = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        # A new rank is the old one plus the number of pieces of it that are smaller.
        group = np.maximum.accumulate(np.where(np.append(True, a[1:] != a[:-1]), np.arange(len(a)), 0))
        head = np.maximum.accumulate(np.where(first, np.arange(len(a)), 0))
        rank[todo[order]] = a + head - group
        size = np.diff(np.append(np.flatnonzero(first), len(a)))
        tied = np.repeat(size > 1, size)
        todo = todo[order][tied]
        offset += 6
        # Tied pieces are equally long or go on, all of them.
        todo = np.sort(todo[lengths[todo] > offset])
    return rank


def _order_names(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``names``: ranks of pairs, of pairs of pairs, and so on,
    until no two are equal."""
    rank, span, n = names.copy(), 1, len(names)
    todo = np.flatnonzero(np.bincount(names, minlength=n)[names] > 1)
    while len(todo):
        later = np.where(todo + span < n, rank[np.minimum(todo + span, n - 1)] + 1, 0)
        own = rank[todo]
        order = np.lexsort((later, own))
        a, b = own[order], later[order]
        first = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        index = np.arange(len(a))
        group = np.maximum.accumulate(np.where(np.append(True, a[1:] != a[:-1]), index, 0))
        rank[todo[order]] = a + np.maximum.accumulate(np.where(first, index, 0)) - group
        size = np.diff(np.append(np.flatnonzero(first), len(a)))
        todo = todo[order][np.repeat(size > 1, size)]
        span *= 2
    out = np.empty(n, np.int64)
    out[rank] = np.arange(n)
    return out


def _spread(found: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Appends positions to the buckets of their symbols, in order."""
    symbol = text[found]
    order = np.argsort(symbol, kind="stable")
    found, symbol = found[order], symbol[order]
    cut = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1])) if len(symbol) else []
    for a, b in zip(cut, [*cut[1:], len(symbol)]):
        buckets[symbol[a]].append(found[a:b])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The sorted suffixes of ``text``: numbers from 0 to 510, the last one smaller than all others.
    Texts have fewer than 2^31 of them, so that places take four bytes.

    Suffixes are classified by whether the next one is larger. Those at the left end of a run
    of smaller ones are sorted by the ranks of the pieces between them. They induce the order of the
    larger suffixes in one pass over the buckets of first symbols, and these the rest in a
    pass backwards. Each bucket is handled as a few whole arrays.
    """
    text = text.astype(np.uint16)
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _types(text)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost):
        leftmost = leftmost[_order_names(_name_pieces(text, smaller, leftmost))]
    size = int(text.max()) + 1
    seeds: list[list[np.ndarray]] = [[] for _ in range(size)]
    large: list[list[np.ndarray]] = [[] for _ in range(size)]
    small: list[list[np.ndarray]] = [[] for _ in range(size)]
    _spread(leftmost, text, seeds)
    small[text[-1]].append(np.array([len(text) - 1], np.int32))
    for symbol in range(size):
        at = 0
        while at < len(large[symbol]):  # grows while suffixes of the same symbol induce each other
            before = np.concatenate(large[symbol][at:]) - 1
            at = len(large[symbol])
            before = before[before >= 0]
            _spread(before[~smaller[before]], text, large)
        for part in seeds[symbol]:
            _spread(part - 1, text, large)
    for symbol in reversed(range(size)):
        at = 0
        while at < len(small[symbol]):
            before = np.concatenate(small[symbol][at:]) - 1
            at = len(small[symbol])
            before = before[before >= 0]
            _spread(before[smaller[before]], text, small)
        for part in reversed(large[symbol]):
            before = part[::-1] - 1
            before = before[before >= 0]
            _spread(before[smaller[before]], text, small)
    return np.concatenate([part for symbol in range(size) for part in
                           [*large[symbol], *(p[::-1] for p in reversed(small[symbol]))]])


def _common_prefix(data: bytes, a: int, b: int, known: int, most: int) -> int:
    """The length of the common prefix of two places of ``data``, from ``known`` on."""
    step = 4096
    while known < most:
        size = min(step, most - known)
        if data[a + known:a + known + size] == data[b + known:b + known + size]:
            known += size
            step *= 2
        elif size == 1:
            break
        else:
            step = size // 2
    return known


def common_prefixes(data: bytes, before: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For every place in ``data`` the length of its common prefix with the place ``before``
    it in suffix order (-1: none), in the order of places. No prefix reaches beyond ``limit``,
    the end of the text that a place belongs to.

    A common prefix is one shorter than that of the place before, unless the symbols in
    front differ. Only there are texts compared, eight bytes at a time.
    """
    n = len(before)
    raw = np.frombuffer(data, np.uint8)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    words = np.ndarray((n + 1,), np.uint64, padded, strides=(1,))
    place = np.arange(n, dtype=np.int32)
    other = np.maximum(before, 0)
    joined = (before > 0) & (place > 0)
    joined[1:] &= (raw[:-1] == raw[other[1:] - 1]) & (limit[1:] == limit[:-1]) & (limit[other[1:]] == limit[other[1:] - 1])
    fresh = np.flatnonzero(~joined & (before >= 0))
    most = np.minimum(limit[fresh] - fresh, limit[other[fresh]] - other[fresh])
    length = np.zeros(len(fresh), np.int64)
    open_ = np.flatnonzero(most > 0)
    for _ in range(128):
        if not len(open_):
            break
        at = length[open_]
        differ = words[fresh[open_] + at] ^ words[other[fresh[open_]] + at]
        same = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8)
        length[open_] = np.minimum(at + same, most[open_])
        open_ = open_[(same == 8) & (length[open_] < most[open_])]
    for k in open_.tolist():
        length[k] = _common_prefix(data, int(fresh[k]), int(other[fresh[k]]), int(length[k]), int(most[k]))
    total = np.zeros(n, np.int32)
    total[fresh] = length + fresh
    start = np.where(joined, np.int32(0), place)
    start = np.maximum.accumulate(start)
    return np.where(before < 0, 0, np.maximum(total[start] - place, 0))

"""Vectorised word hashing over Arrow string arrays.

A word is a run of letters and digits; every byte of a non-ASCII character
counts as a letter.  Words are hashed without making Python strings.  Memory
is bounded by ``BLOCK`` bytes of text at a time plus eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
# 64-bit numbers in a sketch.
SKETCH = 32
PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(PRIME), -1, 1 << 64))

WORD = np.zeros(256, dtype=np.uint8)
for _chars in (b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", range(128, 256)):
    WORD[list(_chars)] = 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(PRIME, BLOCK + 1)
_DOWN = _powers(_INVERSE, BLOCK + 1)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash's base, up to ``BLOCK + 1``."""
    return _UP[:n]


def inverse_powers(n: int) -> np.ndarray:
    return _DOWN[:n]


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's start (and the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), starts


def slices(starts: np.ndarray, limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of at most ``limit`` bytes; a longer text stands alone."""
    i, n = 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + limit, "right")) - 1)
        yield i, j
        i = j


def _tokens(data: np.ndarray, cuts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each run of one nonzero class, ending at ``cuts`` at the latest."""
    kind = classes[data]
    edge = np.empty(len(data), dtype=bool)
    edge[:1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[cuts[cuts < len(data)]] = True
    first = np.flatnonzero(edge)
    last = np.append(first[1:], len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    keep = kind[first] > 0
    first, last = first[keep], last[keep]
    return mix((sums[last] - sums[first]) * _DOWN[first]), first


def hashes(texts: pa.Array, lower: bool = True, classes: np.ndarray = WORD) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes, a slice of texts at a time.

    Yields the index of the slice's first text, all its word hashes in order,
    and the offsets at which each text's words start (and end).  Null texts
    have no words.  Text and case rules follow ``lower``; ``classes`` says which
    bytes form tokens (0: none).
    """
    if lower:
        texts = pc.utf8_lower(texts)
    data, starts = raw(texts)
    for i, j in slices(starts):
        begin, end = int(starts[i]), int(starts[j])
        found, at = [], []
        inside = False
        while begin < end:
            stop = min(end, begin + BLOCK)
            if stop < end:
                # Only a single long text gets here: cut it at its last gap.
                gaps = np.flatnonzero(classes[data[begin:stop]] == 0)
                stop = begin + int(gaps[-1]) + 1 if len(gaps) else stop
            h, first = _tokens(data[begin:stop], starts[i:j] - begin if stop == end and j > i + 1 else np.zeros(0, np.int64), classes)
            if inside and len(first) and first[0] == 0:
                # The rest of a token longer than a block: one hash for all of it.
                found[-1][-1:] = mix(found[-1][-1:] * PRIME + h[:1])
                h, first = h[1:], first[1:]
            if len(h):
                found.append(h)
                at.append(first + begin)
            inside = stop < end and classes[data[stop - 1]] != 0
            begin = stop
        words = np.concatenate(found) if found else np.zeros(0, np.uint64)
        where = np.concatenate(at) if at else np.zeros(0, np.int64)
        yield i, words, np.searchsorted(where, starts[i : j + 1])


def bags(shingle: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (text, shingle) pairs in order, with their counts."""
    order = np.lexsort((shingle, doc))
    s, d = shingle[order], doc[order]
    new = np.ones(len(s), dtype=bool)
    new[1:] = (s[1:] != s[:-1]) | (d[1:] != d[:-1])
    first = np.flatnonzero(new)
    return s[first], d[first], np.diff(np.append(first, len(s)))


def identity(shingle: np.ndarray, doc: np.ndarray, count: np.ndarray, n: int) -> list[np.ndarray]:
    """128 bits that tell the multisets of ``n`` texts apart, as two columns."""
    part = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
    for side, salt in zip(part, (1, 2), strict=True):
        np.add.at(side, doc, mix((shingle ^ np.uint64(salt)) * PRIME) * (2 * count.astype(np.uint64) + np.uint64(1)))
    return [side.view(np.int64) for side in part]


def overlap(left: pa.Array, right: pa.Array, read: Callable[[pa.Array], Iterator[tuple]]) -> np.ndarray:
    """Weighted Jaccard similarity of text pairs.

    ``read`` gives, a slice of texts at a time, the index of the slice's first
    text, and its distinct shingles in order with their texts and counts.
    """
    out = []
    pairs = pa.concat_arrays([left.cast(pa.large_string()), right.cast(pa.large_string())])
    n = len(left)
    order = np.arange(2 * n).reshape(2, n).T.ravel()  # the two texts of a pair side by side
    for start in range(0, n, 64):
        pick = pa.array(order[2 * start : 2 * (start + 64)])
        found = [(s, d + i, c) for i, _, s, d, c in read(pairs.take(pick))]
        shingle, doc, count = (np.concatenate(x) for x in zip(*found, strict=True))
        pair = doc // 2
        by = np.lexsort((doc, shingle, pair))
        shingle, pair, count = shingle[by], pair[by], count[by]
        same = (shingle[1:] == shingle[:-1]) & (pair[1:] == pair[:-1])
        m = len(pick) // 2
        both = np.bincount(pair[1:][same], weights=np.minimum(count[1:], count[:-1])[same], minlength=m)
        total = np.bincount(pair, weights=count, minlength=m)
        out.append(np.divide(both, total - both, out=np.zeros(m), where=total > both))
    return np.concatenate(out) if out else np.zeros(0)


def sketch(shingle: np.ndarray, doc: np.ndarray, count: np.ndarray, n: int) -> pa.ListArray:
    """``SKETCH`` 64-bit numbers for each of ``n`` texts.

    Each occurrence of a shingle flips one bit, so the sketches of two texts
    differ in at most as many bits as one text has occurrences that the other
    lacks."""
    each = np.repeat(np.arange(len(count)), count)
    time = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
    bit = mix(shingle[each] + (time.astype(np.uint64) + np.uint64(7)) * PRIME) % np.uint64(64 * SKETCH)
    flips = np.bincount(doc[each] * 64 * SKETCH + bit.astype(np.int64), minlength=n * 64 * SKETCH)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * SKETCH), pa.array(np.packbits((flips & 1).astype(np.uint8)).view(np.int64)))


def shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width``-word shingle and the text it belongs to.

    A text of fewer words is one shingle; a text without words has none.
    """
    count = np.diff(offsets)
    wide = np.concatenate([words, np.zeros(width, np.uint64)])
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    doc = np.repeat(np.arange(len(count)), n)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(offsets[:-1], n)
    out = np.zeros(len(doc), np.uint64)
    short = np.minimum(count, width)[doc]
    for k in range(width):
        out = np.where(k < short, mix(out + wide[start + k] + np.uint64(k + 1)), out)
    return out, doc

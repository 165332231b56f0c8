"""Remove byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes that starts at two places is repeated.  Every such
window has a key, the smallest hash among the ``GRAM``-byte strings in it, so
equal windows have equal keys wherever they lie.  Runs of windows that take
their key from one place form segments, and only segments whose key returns elsewhere go on.
Where all segments of a key are the same string, all of it is repeated.  The
others are brought together by key and put into suffix order, where repeated
windows are neighbours.

No document is cut short and no key is dropped.  Keys with too much text for
one task are split by the next smallest hash of another kind until they fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.llm import words
from feeshare.llm.suffixes import suffix_array
from feeshare.sources.workspace import materialize

LENGTH = 200
GRAM = 64
CHUNK = 1 << 17
MOST_TEXT = 1 << 23
SPLITS = 8


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` bytes in a row, one for each start."""
    part, width, power = data.astype(np.uint64) + np.uint64(1), 1, int(words.PRIME)
    whole, filled = np.zeros(len(data), np.uint64), 0
    while True:
        if size & width:
            n = len(data) - filled - width + 1
            whole = whole[:n] * np.uint64(power) + part[filled : filled + n]
            filled += width
        if filled == size:
            return words.mix(whole)
        part = part[:-width] * np.uint64(power) + part[width:]
        width, power = 2 * width, power * power % 2**64


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` values in a row."""
    width = 1
    while 2 * width <= span:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = span - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, gram: int = GRAM, kind: int = 0) -> tuple[np.ndarray, ...]:
    """Runs of windows with one key: text, first byte in it, windows, key, content hash.

    ``data`` holds the texts one after the other and ``starts`` their starts and
    the end.  ``kind`` chooses one of many hash functions for the keys.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = words.mix(grams(data, gram) + np.uint64(kind * int(words.PRIME) % 2**64))
    # The low bits hold the place, so that the first of equal hashes wins and runs end where it falls out.
    low = np.uint64(words.BLOCK - 1)
    place = (_lowest((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - gram + 1) & low).astype(np.int64)
    key, n = hashes[place], len(place)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    whole = np.arange(n) + length <= starts[text + 1]
    edge = np.ones(n, dtype=bool)
    edge[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(edge)
    run = np.diff(np.append(first, n))
    first, run = first[whole[first]], run[whole[first]]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * words.powers(len(data)), out=sums[1:])
    content = words.mix((sums[first + run + length - 1] - sums[first]) * words.inverse_powers(len(data))[first] + run.astype(np.uint64))
    return text[first], first - starts[text[first]], run, key[first], content


def _all_segments(texts: pa.Array, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``segments`` of whole texts, a bounded number of bytes at a time."""
    data, starts = words.raw(texts)
    for i, j in words.slices(starts):
        for at in range(int(starts[i]), int(starts[j]), words.BLOCK - length + 1):
            end = min(int(starts[j]), at + words.BLOCK)
            if j > i + 1:
                text, first, *rest = segments(data[at:end], starts[i : j + 1] - at, length, gram)
                yield text + i, first, *rest
                break
            text, first, *rest = segments(data[at:end], np.array([0, end - at]), length, gram)
            yield text + i, first + at - starts[i], *rest


def repeated_windows(strings: list[bytes], copies: list[int], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each string, runs (first, count) of windows that occur more than once in all.

    ``copies`` says how often each string occurs.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings])
    begin = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begin, counts)
    owner = np.repeat(np.arange(len(strings)), counts)
    if not len(at):
        return [[] for _ in strings]
    # A window whose hash is alone can't be repeated; only the others are sorted.
    _, same, total = np.unique(grams(data, length)[at], return_inverse=True, return_counts=True)
    maybe = np.flatnonzero((total[same] > 1) | (np.array(copies)[owner] > 1))
    if not len(maybe):
        return [[] for _ in strings]
    cut = np.flatnonzero(np.append(True, (np.diff(maybe) != 1) | (owner[maybe[1:]] != owner[maybe[:-1]])))
    runs = [(int(owner[maybe[a]]), int(at[maybe[a]]), int(b - a)) for a, b in zip(cut, np.append(cut[1:], len(maybe)), strict=True)]
    held: dict[bytes, int] = {}
    for who, first, n in runs:
        piece = data[first : first + n + length - 1].tobytes()
        held[piece] = held.get(piece, 0) + copies[who]
    again = dict(zip(held, _in_suffix_order(list(held), list(held.values()), length), strict=True))
    out: list[list[tuple[int, int]]] = [[] for _ in strings]
    for who, first, n in runs:
        flags = np.concatenate([[False], again[data[first : first + n + length - 1].tobytes()], [False]])
        change = np.flatnonzero(flags[1:] != flags[:-1]).reshape(-1, 2)
        out[who] += [(int(a + first - begin[who]), int(b - a)) for a, b in change]
    return out


def _in_suffix_order(strings: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """Whether each window of each distinct string is repeated."""
    # Symbol 1 ends every string, so no shared prefix runs past an end.
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int16) + 2
    ends = np.cumsum([len(s) + 1 for s in strings])
    text[ends - 1] = 1
    owner = np.repeat(np.arange(len(strings)), np.diff(ends, prepend=0))
    order = suffix_array(text)
    order = order[order + length < ends[owner[order]]]
    views = np.lib.stride_tricks.sliding_window_view(text, length)
    again = np.array(copies)[owner] > 1
    for i in range(0, len(order) - 1, 1 << 14):
        a, b = order[i : i + (1 << 14)], order[i + 1 : i + 1 + (1 << 14)]
        equal = (views[a[: len(b)]] == views[b]).all(axis=1)
        again[a[: len(b)][equal]] = True
        again[b[equal]] = True
    return [again[end - 1 - len(s) : end - length] for s, end in zip(strings, ends, strict=True)]


def _keep(text: bytes, spans: list[dict]) -> tuple[int, int, str]:
    """Bytes removed, removed runs, and the digest of what stays."""
    merged: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    digest, at = hashlib.sha256(), 0
    for begin, end in merged:
        digest.update(text[at:begin])
        at = end
    digest.update(text[at:])
    return sum(b - a for a, b in merged), len(merged), digest.hexdigest()


def repeated_spans(docs: DataFrame, text_col: str = "text", length: int = LENGTH, gram: int = GRAM, most_text: int = MOST_TEXT) -> DataFrame:
    """The repeated bytes of every distinct text that has any.

    Returns ``t1`` and ``t2`` (``text_keys``) and ``spans``, a list of (begin, end)
    in bytes that may overlap.  Null texts are empty and short ones have no window.
    """
    texts = docs.select(*text_keys(text_col), F.col(text_col).alias("text"))
    fields = "start long, windows long, key long, content long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, first, run, key, content in _all_segments(batch.column(2), length, gram):
                own = [batch.column(c).take(pa.array(text)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(first), pa.array(run), pa.array(key.view(np.int64)), pa.array(content.view(np.int64))], ["t1", "t2", "start", "windows", "key", "content"])

    found = materialize(texts.mapInArrow(cut, f"t1 long, t2 long, {fields}"), "windows")
    keys = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed")).where("n > 1").select("key", "mixed")
    again = materialize(found.join(keys, "key"), "segments")

    mixed = again.where("mixed")
    strings = mixed.groupBy("key", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("t1", "t2", "start", "windows")).alias("s"))
    wanted = strings.groupBy("s.t1", "s.t2").agg(F.collect_list(F.struct("key", "content", "copies", "s.start", "s.windows")).alias("wanted"))
    one = texts.where(F.octet_length("text") >= length).dropDuplicates(["t1", "t2"]).select("t1", "t2", F.col("text").cast("binary").alias("text"))
    pieces = one.join(wanted, ["t1", "t2"]).select("text", F.explode("wanted").alias("w"))
    piece = F.substring("text", F.col("w.start").cast("int") + 1, F.col("w.windows").cast("int") + length - 1)
    pieces = materialize(pieces.select(F.col("w.key").alias("part"), "w.key", "w.content", "w.copies", F.lit(0).cast("long").alias("offset"), piece.alias("piece")), "pieces")

    done = _decided(_split(pieces, length, gram, most_text), length)
    partly = mixed.join(done, ["key", "content"]).select("t1", "t2", (F.col("start") + F.col("first")).alias("start"), "count")
    spans = again.where("NOT mixed").select("t1", "t2", "start", F.col("windows").alias("count")).union(partly).distinct()
    return spans.groupBy("t1", "t2").agg(F.collect_list(F.struct(F.col("start").alias("begin"), (F.col("start") + F.col("count") + length - 1).alias("end"))).alias("spans"))


def _split(pieces: DataFrame, length: int, gram: int, most_text: int) -> DataFrame:
    """``pieces`` with parts of at most ``most_text`` bytes, as far as hashes can part them."""
    for kind in range(1, SPLITS + 1):
        large = pieces.groupBy("part").agg(F.sum(F.octet_length("piece")).alias("bytes")).where(F.col("bytes") > most_text).select("part")
        if large.isEmpty():
            break

        def again(batches: Iterator[pa.RecordBatch], kind: int = kind) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, key, content, copies, offset, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    _, first, run, new, _ = segments(np.frombuffer(piece, np.uint8), np.array([0, len(piece)]), length, gram, kind)
                    n = len(first)
                    parts = words.mix(new + np.uint64(part % 2**64)).view(np.int64)
                    cut = [piece[a : a + b + length - 1] for a, b in zip(first.tolist(), run.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array([key] * n, pa.int64()), pa.array([content] * n, pa.int64()), pa.array([copies] * n, pa.int64()), pa.array(first + offset), pa.array(cut, pa.binary())], batch.schema.names)

        small = pieces.join(large, "part", "left_anti")
        pieces = materialize(small.select(pieces.columns).union(pieces.join(large, "part", "left_semi").select(pieces.columns).mapInArrow(again, pieces.schema)), "pieces")
    return pieces


def _decided(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows by ``key`` and ``content``: ``first`` and ``count``."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, last = 0, None

        def flush() -> pa.RecordBatch:
            runs = repeated_windows([r[5] for r in rows], [r[3] for r in rows], length)
            out = [(r[1], r[2], r[4] + a, n) for r, own in zip(rows, runs, strict=True) for a, n in own]
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(4)], ["key", "content", "first", "count"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= CHUNK and row[0] != last:
                    yield flush()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[5])
                last = row[0]
        if rows:
            yield flush()

    return pieces.repartition("part").sortWithinPartitions("part").mapInArrow(decide, "key long, content long, first long, count long")


def text_keys(text_col: str) -> list:
    """Two independent hashes that stand for a text."""
    return [F.xxhash64(F.lit(k), F.coalesce(F.col(text_col), F.lit(""))).alias(f"t{k}") for k in (1, 2)]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, gram: int = GRAM, most_text: int = MOST_TEXT) -> DataFrame:
    """What stays of each document once repeated strings are gone.

    A byte goes if any ``length`` bytes around it also start anywhere else in
    the corpus, in the same document or another, overlapping or not.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``; a row for each row.
    """

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_keep(t.as_buffer().to_pybytes(), s.as_py() or []) for t, s in zip(texts, spans, strict=True)]
        return pa.array([dict(zip(("n_removed", "n_spans", "kept_sha256"), r, strict=True)) for r in rows], pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    spans = repeated_spans(docs, text_col, length, gram, most_text)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *text_keys(text_col))
    out = texts.join(spans, ["t1", "t2"], "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), kept("text", "spans").alias("k"))
    return out.select("doc_id", "n_bytes", "k.*")

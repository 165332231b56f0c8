"""Near-duplicate groups by weighted MinHash over word shingles.

Each document is a multiset of five-word shingles.  Its signature holds, for
every component, the first arrival among Poisson processes that run on the
shingle's weight axis: a shingle that occurs ``w`` times owns the stretch
[0, w), so two documents agree on a component with a probability equal to
their weighted Jaccard similarity.  The axis is cut into the stretches [0, 1),
[1, 2), [2, 4), [4, 8), ...; one process serves a whole stretch, its points
carry a level inside it, and those above the weight are skipped.  Arrivals are
drawn in order of time, and a process stops once it is later than everything
its document still waits for, so long texts cost little more than one draw
for each shingle.

Signatures are banded, candidates are verified by exact multiset overlap, and
groups are the connected components of verified pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.llm import words
from feeshare.llm.linking import alike_groups
from feeshare.sources.workspace import materialize

WIDTH = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 5


def shingle_bags(texts: pa.Array, width: int = WIDTH) -> Iterator[tuple]:
    """Per slice of texts: index of the first, number of texts, and their
    distinct shingles with text and count."""
    for i, found, offsets in words.hashes(texts):
        yield i, len(offsets) - 1, *words.bags(*words.shingles(found, offsets, width))


def signatures(shingle: np.ndarray, doc: np.ndarray, count: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """Weighted MinHash signatures, ``size`` 64-bit winners a text.

    ``doc`` is in order; texts without shingles get zeros.
    """
    # One process for each stretch of the weight axis that a shingle reaches.
    stretches = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1
    own = np.repeat(np.arange(len(count)), stretches)
    k = np.arange(len(own)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    low = np.where(k == 0, 0.0, 2.0 ** (k - 1))
    length = np.where(k == 0, 1.0, low)
    weight, owner = count[own].astype(float), doc[own]
    seed = words.mix(shingle[own] + k.astype(np.uint64) * words.PRIME)
    now = np.zeros(len(own))

    best = np.full(n_docs * size, np.inf)
    winner = np.zeros(n_docs * size, dtype=np.uint64)
    latest = np.full(n_docs, np.inf)
    step = 0
    while len(seed):
        step += 1
        point = words.mix(seed + np.uint64(step * int(words.PRIME) % 2**64))
        now = now - np.log(((point >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / length
        alive = now < latest[owner]
        if not alive.all():
            seed, point, now, owner, weight, low, length = (x[alive] for x in (seed, point, now, owner, weight, low, length))
        other = words.mix(point ^ words.PRIME)
        level = low + length * ((other >> np.uint64(32)).astype(float) * 2.0**-32)
        hit = np.flatnonzero(level < weight)
        slot = owner[hit] * size + (other[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
        np.minimum.at(best, slot, now[hit])
        won = now[hit] == best[slot]
        winner[slot[won]] = point[hit][won]
        if step < 8 or step % 8 == 0:
            left = np.unique(owner)
            latest[left] = best.reshape(n_docs, size)[left].max(axis=1)
    return winner.reshape(n_docs, size)


def _signed(texts: pa.Array, width: int, bands: int, rows: int) -> Iterator[pa.StructArray]:
    """Number of shingles, identity of the multiset and band keys of each text."""
    for _, n, shingle, doc, count in shingle_bags(texts, width):
        won = signatures(shingle, doc, count, n, bands * rows)
        keys = np.zeros((n, bands), np.uint64)
        for r in range(rows):
            keys = words.mix(keys + won[:, r::rows] + np.arange(1, bands + 1, dtype=np.uint64) * words.PRIME)
        total = np.bincount(doc, weights=count, minlength=n).astype(np.int64)
        part = words.identity(shingle, doc, count, n)
        yield pa.StructArray.from_arrays(
            [
                pa.array(total),
                pa.array(part[0]),
                pa.array(part[1]),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pa.array(keys.ravel().view(np.int64))),
                words.sketch(shingle, doc, count, n),
            ],
            names=["size", "bag1", "bag2", "bands", "sketch"],
        )


def near_copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    width: int = WIDTH,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """One row per document: its id, its group and the group's size.

    The group is the smallest id among the documents that are linked, through
    any chain, by a weighted Jaccard similarity of at least ``similarity``.
    Case, punctuation and spacing do not count.  Texts that are null or hold
    no word are never linked.  Ids must be unique; rows with a null id are
    grouped by text like others but have no id to name their group by.

    Documents with equal multisets are first counted as one; the rest meet in
    the buckets of their bands (see ``linking``).
    """
    read = partial(shingle_bags, width=width)

    @F.arrow_udf("struct<size:bigint,bag1:bigint,bag2:bigint,bands:array<bigint>,sketch:array<bigint>>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = list(_signed(texts, width, bands, rows))
            yield pa.concat_arrays(parts)

    @F.arrow_udf("double")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(words.overlap(left, right, read))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signs = materialize(texts.select("id", signed("text").alias("s")).select("id", "s.*"), "signatures")
    bag = ["bag1", "bag2", "size"]
    worded = signs.where("size > 0")
    one = materialize(worded.groupBy(*bag).agg(F.min("id").alias("rep"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "bags")
    one = one.where("rep IS NOT NULL")
    members = one.select(F.explode("bands").alias("key"), F.col("rep").alias("id"), "size")
    groups = alike_groups(members, texts, alike, one.select(F.col("rep").alias("id"), "sketch"), similarity)

    named = one.join(groups, F.col("rep") == F.col("node"), "left").select(*bag, F.coalesce("component", "rep").alias("group_id"))
    out = signs.select("id", *bag).join(named, bag, "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    sizes = out.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return out.join(sizes, "group_id", "left").select(F.col("id").alias(id_col), "group_id", "group_size")

"""Exact join of documents whose sets of word n-grams are nearly equal.

Two sets with a Jaccard similarity of at least ``s`` differ in no more than
(a + b)(1 - s)/(1 + s) elements.  Sets are grouped into bands of like sizes, and
in a band whose sets may differ in ``k`` elements the domain is cut, by hash,
into floor(k/2) + 1 partitions of three parts each.  Some partition then sees at
most one of the differences, so two of its three parts are equal in both sets.
A set signs every choice of two parts of every partition; similar sets share a
signature for certain.  Sets near the end of a band sign in the next one too.

What shares a signature is compared exactly, and documents are grouped by chains
of links (see ``linking``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.llm import words
from feeshare.llm.linking import alike_groups
from feeshare.sources.workspace import materialize

WIDTH = 3
PERCENT = 90
# Each band's largest size over its smallest.
BAND = 1.25

# Words end at ASCII white space only.
TOKEN = np.ones(256, dtype=np.uint8)
TOKEN[list(b" \t\n\v\f\r")] = 0


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[tuple]:
    """Per slice of texts: index of the first, number of texts, and the distinct
    shingles with their text, each counted once."""
    lower = pc.ascii_lower(texts.cast(pa.large_string()))
    for i, found, offsets in words.hashes(lower, lower=False, classes=TOKEN):
        shingle, doc, count = words.bags(*words.shingles(found, offsets, width))
        yield i, len(offsets) - 1, shingle, doc, np.ones_like(count)


def band_starts(largest: int, percent: int) -> np.ndarray:
    """Smallest size of each band, up to one beyond ``largest``.

    A set's partners lie in its own band or the next to either side."""
    ratio = max(BAND, 100 / percent)
    out = [1]
    while out[-1] <= largest:
        out.append(max(out[-1] + 1, int(np.ceil(out[-1] * ratio))))
    return np.array([*out, int(np.ceil(out[-1] * ratio)) + 1])


def _signed_in(band: np.ndarray, starts: np.ndarray, percent: int, shingle: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures, and the texts they belong to, of every text with a band >= 0."""
    most = starts[band + 1] - 1
    differ = np.where(band >= 0, 2 * most * (100 - percent) // (100 + percent), 0)
    groups = np.where(differ > 0, differ // 2 + 1, 0)  # sets that may not differ are equal
    base = np.cumsum(groups) - groups
    there = groups[doc] > 0
    shingle, doc = shingle[there], doc[there]
    place = words.mix(shingle ^ words.PRIME) % (3 * groups[doc]).astype(np.uint64)
    sums = np.zeros(3 * int(groups.sum()), np.uint64)
    np.add.at(sums, 3 * base[doc] + place.astype(np.int64), words.mix(shingle + words.PRIME))
    sums = sums.reshape(-1, 3)
    owner = np.repeat(np.arange(len(groups)), groups)
    group = np.arange(len(owner)) - base[owner]
    salt = words.mix((band[owner] * 3 + 1).astype(np.uint64) * words.PRIME + group.astype(np.uint64))
    both = [words.mix(words.mix(sums[:, i] + salt) + sums[:, j] + np.uint64(i + j)) for i, j in ((0, 1), (0, 2), (1, 2))]
    return np.stack(both, 1).ravel(), np.repeat(owner, 3)


def signatures(shingle: np.ndarray, doc: np.ndarray, size: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all texts in the order of the texts, and where each text's end."""
    starts = band_starts(int(size.max(initial=0)), percent)
    band = np.searchsorted(starts, size, "right") - 1
    own, of = _signed_in(band, starts, percent, shingle, doc)
    later = np.where((size > 0) & (100 * size >= percent * starts[band + 1]), band + 1, -1)
    more, too = _signed_in(later, starts, percent, shingle, doc)
    key, owner = np.concatenate([own, more]), np.concatenate([of, too])
    return key[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(size)))


def similar_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, width: int = WIDTH
) -> DataFrame:
    """One row per document: its id, the size of its shingle set and its component.

    Two documents link when ``percent`` of their united distinct ``width``-word
    shingles are in both; the component is the smallest id within reach.  Words
    are runs without ASCII white space, and only A-Z lose their case.  A text of
    fewer words is one shingle.  Null, empty and blank texts have no shingle and
    link with nothing.  Ids must be unique; a row with a null id is its own
    component unless others with ids are linked to it.
    """
    read = partial(shingle_sets, width=width)

    @F.arrow_udf("struct<size:bigint,set1:bigint,set2:bigint,keys:array<bigint>,sketch:array<bigint>>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for _, n, shingle, doc, count in read(texts):
                size = np.bincount(doc, minlength=n)
                key, ends = signatures(shingle, doc, size, percent)
                keys = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(key.view(np.int64)))
                columns = [pa.array(size), *map(pa.array, words.identity(shingle, doc, count, n)), keys, words.sketch(shingle, doc, count, n)]
                out.append(pa.StructArray.from_arrays(columns, names=["size", "set1", "set2", "keys", "sketch"]))
            yield pa.concat_arrays(out)

    @F.arrow_udf("double")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(words.overlap(left, right, read))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signs = materialize(texts.select("id", signed("text").alias("s")).select("id", "s.*"), "set-signatures")
    same = ["set1", "set2", "size"]
    one = materialize(signs.where("size > 0").groupBy(*same).agg(F.min("id").alias("rep"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch")), "sets")
    one = one.where("rep IS NOT NULL")
    members = one.select(F.explode("keys").alias("key"), F.col("rep").alias("id"), "size")
    groups = alike_groups(members, texts, alike, one.select(F.col("rep").alias("id"), "sketch"), percent / 100)
    named = one.join(groups, F.col("rep") == F.col("node"), "left").select(*same, F.coalesce("component", "rep").alias("component_id"))
    out = signs.select("id", *same).join(named, same, "left")
    return out.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))

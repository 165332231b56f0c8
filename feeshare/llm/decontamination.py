"""Find benchmark items inside documents.

Documents are read through windows of an item's length.  A window can only reach
the similarity if that share of its places holds shingles of ``WIDTH`` words from
items of its length, and moving it on to the first such place never makes it less
similar, so windows start there; the order of an item's parts doesn't matter.
Windows and items get 128-bit SimHash fingerprints of their words.
Fingerprints at most ``RADIUS`` bits apart agree on at least one of
``RADIUS + 1`` blocks, so an equal join on (length, block, bits) finds all of them,
and the shingles' exact weighted similarity decides.

A shingle weighs as often as it occurs.  Words are runs of letters and digits
in lower case.  An item of fewer than ``WIDTH`` words is one shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeshare.sources.workspace import materialize

WIDTH = 5
SIMILARITY = 0.8
RADIUS = 31
HALF_BLOCKS = (RADIUS + 1) // 2
BLOCK_BITS = 64 // HALF_BLOCKS


def word_list(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(words: Column, width: int) -> Column:
    """The hash of every run of ``width`` words, in order."""
    at = F.sequence(F.lit(0), F.size(words) - width)
    runs = F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))
    return F.when(F.size(words) >= width, runs).otherwise(F.array().cast("array<bigint>"))


def fingerprint(words: Column, seed: int) -> Column:
    """64-bit SimHash: each bit is the majority of that bit over the words' hashes."""
    hashes = F.transform(words, lambda w: F.xxhash64(F.lit(seed), w))
    bit = lambda h, b: F.call_function("shiftright", h, b).bitwiseAND(F.lit(1).cast("bigint"))
    votes = lambda b: F.aggregate(hashes, F.lit(0).cast("bigint"), lambda total, h: total + bit(h, b))
    one = lambda b: F.call_function("shiftleft", (2 * votes(b) > F.size(words)).cast("bigint"), b)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda bits, b: bits.bitwiseOR(one(b)))


def fingerprints(words: Column) -> Column:
    """Both halves of the 128-bit fingerprint."""
    return F.array(fingerprint(words, 1), fingerprint(words, 2))


def blocks(*halves: Column) -> Column:
    """The fingerprint's blocks as (number, bits), one key each."""
    mask = F.lit((1 << BLOCK_BITS) - 1).cast("bigint")
    return F.array(
        *(
            F.shiftrightunsigned(half, BLOCK_BITS * k).bitwiseAND(mask) + F.lit((side * HALF_BLOCKS + k) << BLOCK_BITS)
            for side, half in enumerate(halves)
            for k in range(HALF_BLOCKS)
        )
    )


def window_starts(places: Column, length: Column, width: int, similarity: float) -> Column:
    """Those of the sorted ``places`` from which a window holds enough other places."""
    shingles = F.greatest(length - width + 1, F.lit(1))
    needed = F.ceil(shingles * F.lit(similarity) - F.lit(1e-9)).cast("int")
    return F.filter(places, lambda at, i: F.get(places, i + needed - 1) < at + shingles)


def runs(words: Column, width: int) -> Column:
    """Every run of ``width`` words as text; a shorter list is one run."""
    at = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(at, lambda i: F.array_join(F.slice(words, i, F.lit(width)), " "))


def overlap(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of shingles."""
    times = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = SIMILARITY,
    width: int = WIDTH,
) -> DataFrame:
    """One row for each document and item that it holds.

    Returns ``doc_id``, ``item_id``, ``word`` (the window's first word, from 0) and
    ``similarity`` of the best window.  Null or empty texts and items match
    nothing.  Ids may be null; rows with equal ids count as one document.
    """
    known = items.select(F.col(item_id_col).alias("item_id"), word_list(F.col(item_text_col)).alias("words")).where(F.size("words") > 0)
    known = known.withColumn("length", F.size("words")).withColumn("width", F.least("length", F.lit(width)))
    known = materialize(known.withColumn("bits", fingerprints(F.col("words"))).withColumn("runs", runs(F.col("words"), width)), "items")
    widths = [r[0] for r in known.select("width").distinct().collect()]  # at most `width` values

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = texts.select("doc_id", word_list(F.col("text")).alias("words"))
    met = docs.sparkSession.createDataFrame([], found.select("doc_id", F.lit(0).alias("length"), F.lit(0).alias("at")).schema)
    for w in sorted(widths):
        anchors = known.where(F.col("width") == w).select("length", F.explode(shingle_hashes(F.col("words"), w)).alias("shingle"))
        # Stored, so that Spark knows its size when it chooses how to join it.
        anchors = materialize(anchors.distinct(), "anchors")
        here = found.select("doc_id", F.posexplode(shingle_hashes(F.col("words"), w)).alias("at", "shingle")).join(anchors, "shingle")
        met = met.union(here.select("doc_id", "length", "at"))
    starts = met.groupBy("doc_id", "length").agg(F.array_sort(F.collect_set("at")).alias("places"))
    starts = starts.withColumn("starts", window_starts(F.col("places"), F.col("length"), width, similarity)).where(F.size("starts") > 0)
    windows = materialize(starts.select(F.col("doc_id").alias("_id"), F.struct("length", "starts").alias("w")), "windows").groupBy("_id").agg(F.collect_list("w").alias("windows"))
    views = (
        texts.join(windows, F.col("doc_id").eqNullSafe(F.col("_id")))
        .select("doc_id", word_list(F.col("text")).alias("words"), "windows")
        .select("doc_id", "words", F.explode("windows").alias("w"))
        .select("doc_id", "words", "w.length", F.explode("w.starts").alias("word"))
        .select("doc_id", "word", "length", F.slice("words", F.col("word") + 1, F.col("length")).alias("seen"))
    )
    views = materialize(views.select("doc_id", "word", "length", fingerprints(F.col("seen")).alias("bits2"), "seen"), "views")

    halves = lambda name: blocks(F.get(name, F.lit(0)), F.get(name, F.lit(1)))
    index = known.select("item_id", "length", "bits", "runs", F.explode(halves("bits")).alias("block"))
    probes = views.select("doc_id", "word", "length", "bits2", "seen", F.explode(halves("bits2")).alias("block"))
    apart = sum((F.bit_count(F.get("bits", F.lit(k)).bitwiseXOR(F.get("bits2", F.lit(k)))) for k in (0, 1)), F.lit(0))
    near = probes.join(index, ["length", "block"]).where(apart <= RADIUS)
    near = near.groupBy("doc_id", "word", "item_id").agg(F.first("seen").alias("seen"), F.first("runs").alias("runs"))
    checked = near.withColumn("similarity", overlap(runs(F.col("seen"), width), F.col("runs"))).where(F.col("similarity") >= similarity)
    best = F.max_by(F.struct("word", "similarity"), F.struct("similarity", -F.col("word")))
    return checked.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", "b.word", "b.similarity")


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    held = leaks(docs, items, id_col=id_col, **options).select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(held, F.col("row").getField(id_col).eqNullSafe(F.col("doc_id")), "left_anti").select("row.*")

"""How much the sources of a language differ in their words.

One translate table lower-cases ASCII letters and blanks every other ASCII byte,
so a document becomes its terms with one ``translate`` and one ``split`` of its
UTF-8 bytes.  Counts are added up per source inside tasks and stay sparse: terms
that a source lacks are never rows.

Probabilities are whole parts of ``UNIT`` and every sum is one of whole numbers,
so results do not depend on the order of work.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeshare.llm import tokens
from feeshare.sources.workspace import materialize

UNIT = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP = 200
# Distinct terms that a task holds before it passes their counts on.
HELD = 1_000_000
# A document counts this much beside the occurrences in the same number.
DOCUMENT = 1 << 40

_LETTERS = re.compile(rb"[A-Za-z\x80-\xff]")
TERMS = bytes(ord(chr(b).lower()) if b < 128 and _LETTERS.match(bytes([b])) else b if b >= 128 else 32 for b in range(256))
_GAP = re.compile(rb"[^A-Za-z\x80-\xff]")

COUNTS = "lang string, source string, term string, n long, docs long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; a row without a
    term for every group."""
    held: dict[tuple, Counter] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), total in held.items():
            size = len(total)
            both = np.fromiter(total.values(), np.int64, size)
            terms = pa.array(list(total), pa.binary()).cast(pa.string())
            columns = [pa.repeat(lang, size + 1), pa.repeat(source, size + 1), pa.concat_arrays([terms, pa.nulls(1, pa.string())])]
            columns += [pa.array(np.append(x, 0)) for x in (both % DOCUMENT, both // DOCUMENT)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total = held.setdefault((lang, source), Counter())
            before = len(total)
            found: Counter = Counter()
            for piece in tokens.pieces(text.encode(), _GAP):
                found.update(piece.translate(TERMS).split())
            total.update(found)
            total.update(dict.fromkeys(found, DOCUMENT))
            size += len(total) - before
            if size >= HELD:
                yield from flush()
                size = 0
    yield from flush()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents per (lang, source, term); null columns are ''.

    Every occurring group also has a row with a null term."""
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return read.mapInArrow(_counted, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column | str, total: str, terms: str) -> Column:
    """1 + floor(UNIT * (count + 1) / (total + terms)), beyond 64 bits where needed."""
    count = F.col(count) if isinstance(count, str) else count
    above = (count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    below = F.greatest(F.col(total) + F.col(terms), F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", above, below)


def _excess(p: Column | str, q: Column | str) -> Column:
    """floor((p - q)^2 / q)."""
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """Divergence of each source from the others of its language, and its terms.

    A language keeps the terms found in ``least_documents`` of its documents.
    With p a source's smoothed share of a term and q another one's, the excess is
    floor((p - q)^2 / q).  Part ``pair`` sums it over all kept terms for every
    other source; part ``term`` lists the ``top`` terms that a source uses more
    than its language does.  Documents without terms still make a group; repeated
    rows count each time.

    A pair's sum starts from terms that neither source has, adds what each term of
    one source changes against the other's share of a missing term (once for each
    different count), and mends it for terms that both have.
    """
    counts = materialize(term_counts(docs.select("lang", "source", "text")), "term-counts")
    totals = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs"))
    kept = materialize(totals.where(F.col("docs") >= least_documents).select("lang", "term", "all_n"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("all_n").alias("lang_n"))
    cells = materialize(counts.where("n > 0").join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "all_n"), "kept-counts")
    sums = cells.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    groups = counts.where("term IS NULL").select("lang", "source").join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    groups = materialize(groups.select("lang", "source", zero("source_n"), zero("v"), zero("lang_n")), "sources")
    groups = groups.withColumn("missing", _share(F.lit(0), "source_n", "v"))
    shares = materialize(cells.join(groups, ["lang", "source"]).withColumn("p", _share("n", "source_n", "v")), "term-shares")

    pairs = _pairs(groups, shares)
    q = _share("all_n", "lang_n", "v")
    more = shares.withColumn("q", q).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _excess("p", "q").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = lambda rows: rows.withColumn("rank", place.cast("int"))
    return ranked(pairs).unionByName(ranked(more).where(F.col("rank") <= top))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Summed excess of every source over every other of its language."""
    one = groups.select("lang", "source", "v", F.col("missing").alias("p0"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("q0"))
    base = one.join(other, "lang").where("source <> item").withColumn("none", _excess("p0", "q0"))
    # Each different share of a source's terms, with the number of terms that have it.
    levels = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("times"))
    left = base.join(levels, ["lang", "source"]).select("lang", "source", "item", (F.col("times") * (_excess("p", "q0") - F.col("none"))).alias("value"))
    back = levels.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "times")
    right = base.join(back, ["lang", "item"]).select("lang", "source", "item", (F.col("times") * (_excess("p0", "q") - F.col("none"))).alias("value"))
    # Terms that both have: sources that give a term the same share are alike in it.
    x = shares.select("lang", "term", "source", "p", F.col("missing").alias("p0"))
    y = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("missing").alias("q0"))
    mended = _excess("p", "q") - _excess("p", "q0") - _excess("p0", "q") + _excess("p0", "q0")
    both = x.join(y, ["lang", "term"]).where("source <> item").groupBy("lang", "source", "item").agg(F.sum(mended).alias("value"))
    start = base.select("lang", "source", "item", (F.col("v") * F.col("none")).alias("value"))
    summed = start.unionByName(left).unionByName(right).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

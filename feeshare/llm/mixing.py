"""Mix sources to target weights along a time-varying curriculum.

A source's weight moves over the training run.  Its integral up to a moment is
the share of the source's words that are due by then, so inverting it gives
every document the moment at which it is read.  Sources whose weight asks for
more words than they hold are passed over several times.

All steps are joins, aggregates and windows.  A source's documents are dealt
into ``CELLS`` cells by a hash, and running sums go over cells first and over
the rows of a cell second, so no window holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeshare.sources.workspace import materialize

CELLS = 1 << 14
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, most: float = MOST_PASSES) -> DataFrame:
    """Add ``target``: the words to take from each source.

    ``sources`` has a row for each source with its ``source_size`` and
    ``weight`` (above 0).  The targets add up to all sizes and follow the
    weights, but none exceeds ``most`` times its source; what a full source
    can't take is shared among the others by weight.
    """
    full = F.col("source_size") * F.lit(float(most))
    by_need = Window.orderBy(full / F.col("weight"), "source")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # The price of a weight unit if exactly the sources before this one are full; the right one is the highest.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return sources.withColumn("_price", left / weights).withColumn("target", F.least(full, F.col("weight") * F.max("_price").over(everything))).drop("_price")


def moment(share: Column, start: Column, end: Column) -> Column:
    """When a source has given ``share`` of its words, as a part of the run.

    The weight moves in a line from ``start`` to ``end``; its integral is a
    quadratic, inverted here in the form that is stable for equal weights.
    """
    return F.when(share <= 0, 0.0).otherwise(share * (start + end) / (start + F.sqrt(F.greatest(start * start + (end * end - start * start) * share, F.lit(0.0)))))


def scheduled(docs: DataFrame, sources: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size", seed: int = 0) -> DataFrame:
    """How often each document is read, and when.

    ``sources`` has ``source``, ``source_size``, ``target`` and the weights
    ``start`` and ``end`` of the run.  A document is read in a pass over its
    source when its middle lies within the target, so a source misses its
    target by at most half a document.  Null sources are a source; documents
    without words are read with their neighbours.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``passes`` and ``positions``, from 0 to 1, one for each pass.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.col(size_col).alias("size"))
    rows = rows.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn("_cell", F.pmod("_order", F.lit(CELLS)))
    so_far = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("source", "_cell").agg(F.sum("size").alias("_sum")).withColumn("_offset", F.coalesce(F.sum("_sum").over(so_far), F.lit(0)))
    plan = sources.select(F.col("source").alias("_source"), "source_size", "target", "start", "end")
    offsets = cells.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select("_source", F.col("_cell").alias("_at"), "_offset", "source_size", "target", "start", "end")
    within = Window.partitionBy("source", "_cell").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_offset") + F.coalesce("_inner", F.lit(0)) + F.col("size") / 2
    passes = F.when(F.col("target") > F.col("_middle"), F.ceil((F.col("target") - F.col("_middle")) / F.col("source_size"))).otherwise(0).cast("int")
    moments = F.transform(
        F.slice(F.sequence(F.lit(0), F.col("passes")), F.lit(1), F.col("passes")),
        lambda k: moment((k * F.col("source_size") + F.col("_middle")) / F.col("target"), F.col("start"), F.col("end")),
    )
    return (
        rows.withColumn("_inner", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_at")))
        .withColumn("_middle", middle)
        .withColumn("passes", passes)
        .select("doc_id", "source", "size", "source_size", "target", "passes", moments.alias("positions"))
    )


def training_order(rows: DataFrame, position: str = "position", id_col: str = "doc_id") -> DataFrame:
    """``rows`` sorted in ranges of ``position``, ties by id; rows that are never read come last."""
    return rows.orderBy(F.col(position).asc_nulls_last(), id_col)


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), seed: int = 0) -> DataFrame:
    """The ``scheduled`` readings of ``docs`` (``doc_id``, ``source``, ``text``).

    Sources in code-point order, null last, take ``weights`` in turn.  Heavy
    sources fade over the run and light ones grow.  Sizes are in words.
    """
    rows = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    ranks = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (ranks % len(weights) + 1).cast("int"))
    lean = F.col("weight") / F.lit(float(sum(weights)))
    sources = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight))
    sources = materialize(sources.withColumn("start", F.lit(0.5) + lean).withColumn("end", F.lit(1.5) - lean), "targets")
    return scheduled(rows, sources, seed=seed)

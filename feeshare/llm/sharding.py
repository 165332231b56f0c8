"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Documents and virtual nodes lie on a ring of ``CELLS`` cells.  A document
belongs to the next node clockwise.  No shard takes more than its capacity:
what a full one can't take moves on clockwise to nodes of shards that have room.
The capacities add up to the number of documents, so shards are equal to within
one row, and only the overflow leaves its home.  Many nodes for each shard keep
the overflow small, and with it what moves when a shard is added.

The ring's nodes are few whatever the number of documents, so the overflow is
worked out on them, by running sums.  Documents are numbered within
cells, never within a whole node or shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeshare.sources.workspace import materialize

CELLS = 1 << 18
NODES = 1024


def _before(column: str, *order: str, by: tuple[str, ...] = ()) -> F.Column:
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(window), F.lit(0)).cast("long")


def ring(spark, shards: int, nodes: int = NODES) -> DataFrame:
    """``node`` (the cell it lies in), ``shard`` and ``arc``, the cells it owns.

    Where nodes meet in a cell a hash decides whose it is.  Each shard keeps one
    node at least, in a cell of its own.
    """
    points = spark.range(shards * nodes).select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("k"))
    hashed = points.where("k > 0").select(F.pmod(F.xxhash64("shard", "k"), F.lit(CELLS)).alias("node"), "shard", F.lit(1).alias("later"))
    first = points.where("k = 0").select(F.floor((F.col("shard") + 0.5) * CELLS / shards).alias("node"), "shard", F.lit(0).alias("later"))
    spots = hashed.union(first).groupBy("node").agg(F.min_by("shard", F.struct("later", F.xxhash64("node", "shard"))).alias("shard"))
    back = F.lag("node").over(Window.orderBy("node"))
    return spots.withColumn("arc", F.col("node") - F.coalesce(back, F.max("node").over(Window.partitionBy()) - CELLS))


def overflow_plan(nodes: DataFrame, shards: int) -> DataFrame:
    """Where the rows of every node go.

    ``nodes`` has ``node``, ``shard``, ``arc`` and the number of ``rows`` at
    home there.  Returns pieces: the home rows numbered ``low`` to below
    ``high`` of ``node`` go to ``shard`` from slot ``slot`` on.
    """
    total = F.sum("rows").over(Window.partitionBy())
    shard_rows = F.floor(total / shards) + (F.col("shard") < total % shards).cast("long")
    shard = Window.partitionBy("shard")
    at_home = F.sum("rows").over(shard)
    stay = F.least(shard_rows, at_home)
    # The nodes of a full shard keep their rows in a fixed mixed order, so a smaller capacity sends on a few more
    # and changes nothing else.  The nodes of a shard with room offer it by the arcs they own.
    kept_to = lambda rows: F.least(rows, stay)
    free_to = lambda cells: F.floor(cells * (shard_rows - stay) / F.sum("arc").over(shard)).cast("long")
    ordered = nodes.withColumn("_turn", F.xxhash64("node"))
    filled = ordered.withColumn("_rows", _before("rows", "_turn", by=("shard",))).withColumn("_cells", _before("arc", "_turn", by=("shard",)))
    filled = filled.select(
        "*", kept_to(F.col("_rows")).alias("_kept"), kept_to(F.col("_rows") + F.col("rows")).alias("_kept_to"),
        free_to(F.col("_cells")).alias("_free_from"), free_to(F.col("_cells") + F.col("arc")).alias("_free_to"),
    )
    filled = filled.select(
        "node", "shard", "rows", (F.col("_kept") + F.col("_free_from")).alias("base"),
        (F.col("_kept_to") - F.col("_kept")).alias("kept"), (F.col("_free_to") - F.col("_free_from")).alias("_free"),
    ).withColumn("_more", F.col("rows") - F.col("kept"))
    # Overflow is settled clockwise from the node up to which the ring lacks most rows: from there none wraps round.
    sums = filled.withColumn("_sum", _before("_more", "node") + F.col("_more") - _before("_free", "node") - F.col("_free"))
    start = F.min_by("node", F.struct("_sum", "node")).over(Window.partitionBy())
    over = sums.withColumn("_turn", F.pmod(F.col("node") - start - 1, F.lit(CELLS)))
    over = over.withColumn("_from", _before("_more", "_turn")).withColumn("_to", _before("_free", "_turn"))
    home = over.where("kept > 0").select("node", F.lit(0).cast("long").alias("low"), F.col("kept").alias("high"), "shard", F.col("base").alias("slot"))
    # Lay the moved rows and the free places side by side: every piece lies between two neighbouring marks.
    marks = over.where("_more > 0").select(F.col("_from").alias("at"), F.struct("node", "kept", "_from").alias("source"), F.lit(None).alias("place"))
    marks = marks.unionByName(over.where("_free > 0").select(F.col("_to").alias("at"), F.struct("shard", (F.col("base") + F.col("kept")).alias("slot"), "_to").alias("place")), allowMissingColumns=True)
    along = Window.orderBy("at")
    end = F.sum("_more").over(Window.partitionBy())
    ends = over.select(end.alias("_end")).limit(1)
    cut = marks.groupBy("at").agg(F.max("source").alias("source"), F.max("place").alias("place"))
    cut = cut.select("at", F.lead("at").over(along).alias("next"), F.last("source", True).over(along).alias("s"), F.last("place", True).over(along).alias("p"))
    moved = cut.join(F.broadcast(ends)).select(
        F.col("s.node").alias("node"),
        (F.col("s.kept") + F.col("at") - F.col("s._from")).alias("low"),
        (F.col("s.kept") + F.coalesce("next", "_end") - F.col("s._from")).alias("high"),
        F.col("p.shard").alias("shard"),
        (F.col("p.slot") + F.col("at") - F.col("p._to")).alias("slot"),
    )
    return home.union(moved)


def sharded(docs: DataFrame, shards: int, id_col: str = "doc_id", nodes: int = NODES) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, gapless from 0 in a shard.

    Shards differ by one row at most, whatever the sizes of texts or sources.
    Rows with equal ids stay next to each other; null ids are spread by the
    rest of the row.  ``shards`` may be up to ``CELLS``.  ``docs`` is read twice,
    so it should be a stored table.
    """
    kept = docs.drop("shard", "slot")
    rest = [c for c in kept.columns if c != id_col]
    point = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(*rest) if rest else F.lit(0))
    # The row travels as one column, so its names never meet those used here.
    rows = kept.select(F.struct(id_col, *rest).alias("row"), point.alias("_point")).withColumn("_cell", F.pmod("_point", F.lit(CELLS)))
    spots = ring(docs.sparkSession, shards, nodes).withColumnRenamed("node", "_cell")
    counted = rows.groupBy("_cell").agg(F.count(F.lit(1)).alias("rows")).join(spots, "_cell", "full")
    # From the end of the ring back, the last node seen is the next one clockwise.
    back = Window.orderBy(F.desc("_cell")).rowsBetween(Window.unboundedPreceding, 0)
    owner = F.coalesce(F.last(F.when(F.col("shard").isNotNull(), F.col("_cell")), True).over(back), F.min(F.when(F.col("shard").isNotNull(), F.col("_cell"))).over(Window.partitionBy()))
    # The last cells of the ring belong to its first node, and come first there.
    owned = counted.select("_cell", "shard", "arc", F.coalesce("rows", F.lit(0)).alias("rows"), owner.alias("node"))
    cells = materialize(owned.withColumn("_turn", F.pmod(F.col("_cell") - F.col("node") - 1, F.lit(CELLS))).withColumn("offset", _before("rows", "_turn", by=("node",))), "ring")
    per_node = cells.groupBy("node").agg(F.max("shard").alias("shard"), F.max("arc").alias("arc"), F.sum("rows").alias("rows"))
    plan = materialize(overflow_plan(per_node, shards).select(F.col("node").alias("_node"), "low", "high", "shard", F.col("slot").alias("_slot")), "overflow")
    numbered = rows.withColumn("_number", F.row_number().over(Window.partitionBy("_cell").orderBy("_point", "row")) - 1)
    # At most CELLS cells, and three pieces for each node of the ring.
    at = numbered.join(F.broadcast(cells.select("_cell", "node", "offset")), "_cell").withColumn("_number", F.col("_number") + F.col("offset"))
    placed = at.join(F.broadcast(plan), (F.col("node") == F.col("_node")) & (F.col("_number") >= F.col("low")) & (F.col("_number") < F.col("high")))
    return placed.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("_slot") + F.col("_number") - F.col("low")).cast("long").alias("slot"))

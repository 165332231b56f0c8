"""Call trees: validation, parents, own (exclusive) steps and roots.

A call's inclusive step count covers its own work and all of its
descendants'.  Its own work is the inclusive count minus the inclusive counts
of its direct children, so one aggregate of children per parent and one join
cover trees of any depth.  Call ids begin with the block number and the
transaction index, so trees never cross transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeshare.functions import paths
from feeshare.functions.addresses import normalized

SCAN_COLUMNS = ["block_number", "trace_id", "tx_hash", "trace_type", "caller", "contract", "function", "steps"]
PREPARED_COLUMNS = ["trace_id", "block_number", "path", "tx_hash", "trace_type", "caller", "contract", "function", "steps"]
EXCLUSIVE_COLUMNS = ["trace_id", "block_number", "tx_hash", "trace_type", "caller", "contract", "function", "steps", "individual_steps"]


TX = "_tx"
# Marks calls whose step count is not recorded.
UNCOUNTED = "_uncounted"


def prepared_by_transaction(scanned: DataFrame) -> DataFrame:
    """``prepare_traces`` with the transaction id kept in ``_tx`` and the rows
    hash-partitioned by it.

    A call's parent and children share its transaction, so one shuffle by
    transaction serves de-duplication, the quarantine of transactions with a
    conflicting id (a window over the transaction) and, downstream, the
    children sums of ``exclusive_steps``.  The size of a transaction's tree is
    capped by the chain's per-transaction step limit, so no partition key
    grows with the data.
    """
    row = F.struct(*[F.col(c) for c in SCAN_COLUMNS])
    by_id = (
        scanned.withColumn(TX, paths.transaction_id("trace_id"))
        .repartition(TX)
        .groupBy(TX, "trace_id")
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    )
    conflict = (~F.col("lo").eqNullSafe(F.col("hi"))).cast("int")
    flagged = by_id.withColumn("_bad", F.max(conflict).over(Window.partitionBy(TX)))
    return flagged.where(F.col("_bad") == 0).select(
        TX,
        "trace_id",
        "lo.block_number",
        paths.path("trace_id").alias("path"),
        "lo.tx_hash",
        "lo.trace_type",
        "lo.caller",
        normalized("lo.contract").alias("contract"),
        "lo.function",
        F.coalesce(F.col("lo.steps"), F.lit(0)).cast("bigint").alias("steps"),
        F.col("lo.steps").isNull().alias(UNCOUNTED),
    )


def prepare_traces(scanned: DataFrame) -> DataFrame:
    """Validated calls of a scan: one row per call id.

    Identical repeated rows count once.  An id found in differing rows makes
    its whole transaction invalid, and every call of that transaction is left
    out (see ``quarantine_traces``).  ``steps`` null becomes 0, the id is split
    into ``path`` and the contract is normalized.
    """
    return prepared_by_transaction(scanned).select(*PREPARED_COLUMNS)


def quarantine_traces(scanned: DataFrame) -> DataFrame:
    """Rows that break the id rules, one per distinct offending row.

    Reasons, first match wins: ``conflicting_id`` (the id occurs in differing
    rows), ``same_transaction`` (another id of its transaction conflicts),
    ``bad_id`` (empty segment, fewer than two segments, or a first segment
    that is not the block number).  Rows are hash-partitioned by transaction
    once; de-duplication and both flags are computed inside that partitioning.
    """
    distinct_rows = (
        scanned.withColumn(TX, paths.transaction_id("trace_id"))
        .repartition(TX)
        .dropDuplicates()
    )
    copies = F.count(F.lit(1)).over(Window.partitionBy(TX, "trace_id"))
    flagged = distinct_rows.withColumn("_conflict", copies > 1)
    flagged = flagged.withColumn("_bad_tx", F.max(F.col("_conflict").cast("int")).over(Window.partitionBy(TX)) == 1)
    reason = (
        F.when(F.col("_conflict"), "conflicting_id")
        .when(F.col("_bad_tx"), "same_transaction")
        .when(paths.has_bad_shape("trace_id", "block_number"), "bad_id")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("trace_id", "block_number", "tx_hash", "contract", "steps", "reason")
    )


def transactions_left_out(scanned: DataFrame, loaded: DataFrame) -> DataFrame:
    """Transactions (``_tx``) of a scan that have no call among the ``loaded`` ones."""
    tx = paths.transaction_id("trace_id")
    there = loaded.select(tx.alias("_loaded")).distinct()
    return scanned.select(tx.alias(TX)).distinct().join(there, F.col(TX).eqNullSafe(F.col("_loaded")), "left_anti")


def doubtful_calls(scanned: DataFrame, left_out: DataFrame) -> DataFrame:
    """The calls of a scan that ``quarantine_traces`` can refuse: those of the
    transactions ``left_out`` of a load, whole, and those whose id has a bad shape."""
    marked = left_out.select(F.col(TX).alias("_out"), F.lit(True).alias("_left_out"))
    rows = scanned.join(marked, paths.transaction_id("trace_id").eqNullSafe(F.col("_out")), "left")
    return rows.where(F.col("_left_out") | paths.has_bad_shape("trace_id", "block_number")).select(*scanned.columns)


def _with_tx(prepared: DataFrame) -> DataFrame:
    if TX in prepared.columns:
        return prepared
    return prepared.withColumn(TX, paths.transaction_id("trace_id"))


def _look_up_in_transaction(prepared: DataFrame, wanted: Column, carried: list[str]) -> DataFrame:
    """Answer, for every call, whether ids of its own transaction are calls.

    ``wanted`` gives per call an array of structs with a ``key`` field (the
    ids to look up; null never matches) and any other fields.  Each call
    becomes one record for itself plus one per wanted entry; a window over
    (transaction, key) tells whether a call holds that key.  Returns every
    record with ``TX``, ``trace_id`` (the asking call), ``_self``, the
    entry's fields, ``found`` and the ``carried`` columns of the asking call.
    Given rows partitioned by transaction, as ``prepared_by_transaction``
    returns them, this adds no shuffle: an id is only ever looked up inside
    its own transaction.
    """
    prepared = _with_tx(prepared)
    entry_type = prepared.select(wanted.alias("w")).schema["w"].dataType.elementType
    me = F.struct(F.lit(True).alias("_self"), F.lit(None).cast(entry_type).alias("_entry"), F.col("trace_id").alias("_key"))
    asks = F.transform(wanted, lambda e: F.struct(F.lit(False).alias("_self"), e.alias("_entry"), e["key"].alias("_key")))
    records = prepared.select(TX, "trace_id", *carried, F.explode(F.concat(F.array(me), asks)).alias("_r")).select(
        TX, "trace_id", *carried, "_r._self", "_r._entry", "_r._key"
    )
    found = F.max(F.col("_self").cast("int")).over(Window.partitionBy(TX, "_key")) == 1
    return records.withColumn("found", F.coalesce(found, F.lit(False)))


def _parent_lookup(prepared: DataFrame, carried: list[str]) -> DataFrame:
    p = F.col("path")
    wanted = F.filter(F.array(F.struct(paths.candidate_parent(p).alias("key"))), lambda e: paths.links_to_parent(p))
    return _look_up_in_transaction(prepared, wanted, carried)


def call_parents(prepared: DataFrame) -> DataFrame:
    """Each call's parent id, or null for roots.

    The parent is the id without its last segment when the path has at least
    three segments, the last segment is not ``v`` or ``f``, and that id is a
    prepared call.  A missing parent is not replaced by a grandparent.
    """
    records = _parent_lookup(prepared, ["block_number"])
    parent = F.when(~F.col("_self") & F.col("found"), F.col("_key"))
    return records.groupBy(TX, "trace_id").agg(
        F.first("block_number").alias("block_number"), F.max(parent).alias("parent_id")
    ).select("trace_id", "block_number", "parent_id")


def exclusive_steps(prepared: DataFrame) -> DataFrame:
    """Every prepared call with ``individual_steps``: its steps minus the
    summed steps of its direct children."""
    return own_steps_by_transaction(prepared).select(*EXCLUSIVE_COLUMNS)


def own_steps_by_transaction(prepared: DataFrame) -> DataFrame:
    """``exclusive_steps`` with the transaction id kept in ``_tx``, by which the
    rows stay partitioned.

    Each call contributes two records keyed within its transaction: itself
    under its own id, and its steps under its candidate parent's id.  One
    aggregate per (transaction, id) then holds the call and its children's
    sum; keys without a call (missing parents) are dropped, which makes
    orphans roots.  Matching is on the exact id, so ``10_1`` never collects
    ``10_10_0``.  Results are not clamped.  Given ``prepared_by_transaction``
    output the aggregate reuses its partitioning and adds no shuffle.
    """
    if TX not in prepared.columns:
        prepared = prepared.withColumn(TX, paths.transaction_id("trace_id"))
    p = F.col("path")
    call = F.struct(*[F.col(c) for c in PREPARED_COLUMNS])
    call_type = prepared.select(call.alias("c")).schema["c"].dataType
    own = F.struct(
        F.col("trace_id").alias("key"),
        call.alias("call"),
        F.lit(0).cast("bigint").alias("child_steps"),
    )
    as_child = F.struct(
        paths.candidate_parent(p).alias("key"),
        F.lit(None).cast(call_type).alias("call"),
        F.col("steps").alias("child_steps"),
    )
    roles = F.when(paths.links_to_parent(p), F.array(own, as_child)).otherwise(F.array(own))
    records = prepared.select(TX, F.explode(roles).alias("r"))
    per_key = records.groupBy(TX, F.col("r.key").alias("_key")).agg(
        F.first("r.call", ignorenulls=True).alias("call"),
        F.sum("r.child_steps").alias("_children"),
    )
    return per_key.where(F.col("call").isNotNull()).select(
        TX,
        *[F.col(f"call.{c}").alias(c) for c in EXCLUSIVE_COLUMNS if c != "individual_steps"],
        (F.col("call.steps") - F.col("_children")).cast("bigint").alias("individual_steps"),
    )


def own_steps_across_gaps(prepared: DataFrame) -> DataFrame:
    """Own steps as recorded and as they would be if no call were missing.

    A missing call, or one without a step count, is a gap: its callees' steps
    were counted by the nearest counted call above it, from which
    ``corrected_steps`` subtracts them.  Gaps themselves get 0.  No call is
    above a validation or fee call.  Takes ``prepared_by_transaction`` rows
    and looks every ancestor up inside its transaction, without a shuffle.
    """
    p, size = F.col("path"), F.size("path")
    removed = lambda i: F.slice(p, i + 1, F.greatest(size - i, F.lit(0)))
    kept = F.filter(
        F.sequence(F.lit(2), F.greatest(size - 1, F.lit(2))),
        lambda i: (i < size) & ~F.arrays_overlap(removed(i), F.array(*map(F.lit, paths.DETACHED_SEGMENTS))),
    )
    above = F.transform(kept, lambda i: F.struct(F.array_join(F.slice(p, 1, i), paths.SEPARATOR).alias("key"), i.alias("i")))
    # A call's own record alone carries its data; a lookup has the ids only.
    me = F.struct("block_number", "contract", "steps", UNCOUNTED)
    nobody = F.lit(None).cast(prepared.select(me.alias("c")).schema["c"].dataType)
    record = lambda key, call, i: F.struct(key.alias("key"), call.alias("call"), i.cast("int").alias("i"))
    lookups = F.transform(above, lambda a: record(a["key"], nobody, a["i"]))
    records = prepared.select(TX, "trace_id", F.explode(F.concat(F.array(record(F.col("trace_id"), me, F.lit(None))), lookups)).alias("r"))
    counts = F.col("r.call").isNotNull() & ~F.col(f"r.call.{UNCOUNTED}")
    counted = F.max(F.coalesce(counts, F.lit(False)).cast("int")).over(Window.partitionBy(TX, F.col("r.key"))) == 1
    holder = F.when(F.col("r.call").isNull() & F.col("_counted"), F.struct("r.i", "r.key"))
    calls = (
        records.withColumn("_counted", counted)
        .groupBy(TX, "trace_id")
        .agg(F.first("r.call", ignorenulls=True).alias("_call"), F.max(holder)["key"].alias("_holder"))
        .select(TX, "trace_id", "_holder", "_call.*", paths.path("trace_id").alias("path"))
    )
    none = F.lit(0).cast("bigint")
    role = lambda key, call, child, held: F.struct(key.alias("key"), call.alias("call"), child.alias("child"), held.alias("held"))
    roles = F.array(
        role(F.col("trace_id"), me, none, none),
        role(F.when(paths.links_to_parent(p), paths.candidate_parent(p)), nobody, F.col("steps"), none),
        role(F.col("_holder"), nobody, none, F.col("steps")),
    )
    per_call = (
        calls.select(TX, F.explode(F.filter(roles, lambda r: r["key"].isNotNull())).alias("r"))
        .groupBy(TX, F.col("r.key").alias("trace_id"))
        .agg(F.first("r.call", ignorenulls=True).alias("call"), F.sum("r.child").alias("_children"), F.sum("r.held").alias("_held"))
        .where(F.col("call").isNotNull())
    )
    return per_call.select(
        "trace_id",
        "call.block_number",
        "call.contract",
        (F.col("call.steps") - F.col("_children")).cast("bigint").alias("individual_steps"),
        F.when(F.col(f"call.{UNCOUNTED}"), none).otherwise(F.col("call.steps") - F.col("_held")).cast("bigint").alias("corrected_steps"),
    )


def orphan_calls(prepared: DataFrame) -> DataFrame:
    """Calls whose candidate parent is not a prepared call."""
    records = _parent_lookup(prepared, ["block_number", "contract", "steps"])
    return records.where(~F.col("_self") & ~F.col("found")).select(
        "trace_id", "block_number", F.col("_key").alias("missing_parent"), "contract", "steps"
    )


def negative_exclusive_steps(exclusive: DataFrame) -> DataFrame:
    """Calls whose own steps come out negative, with their children's sum."""
    return exclusive.where(F.col("individual_steps") < 0).select(
        "trace_id",
        "block_number",
        "contract",
        "steps",
        "individual_steps",
        (F.col("steps") - F.col("individual_steps")).alias("children_steps"),
    )


def call_tree_roots(prepared: DataFrame) -> DataFrame:
    """Root and depth of every call, following parent links to any depth.

    Walking up from a call with ``L`` segments, the link from prefix ``i`` to
    prefix ``i-1`` (``3 <= i <= L``) holds when segment ``i`` is not detached
    and prefix ``i-1`` is a call.  The root is the prefix at the highest
    broken link (at most two segments when none is broken), so every ancestor
    prefix is looked up once, within the transaction, and no iteration is
    needed.
    """
    p = F.col("path")
    steps_up = F.sequence(F.lit(3), F.greatest(F.size(p), F.lit(3)))
    links = F.transform(
        F.filter(steps_up, lambda i: i <= F.size(p)),
        lambda i: F.struct(
            F.when(~F.element_at(p, i).isin(*paths.DETACHED_SEGMENTS), F.array_join(F.slice(p, 1, i - 1), paths.SEPARATOR)).alias("key"),
            i.alias("i"),
        ),
    )
    records = _look_up_in_transaction(prepared, links, ["path"])
    broken = F.when(~F.col("_self") & ~F.col("found"), F.col("_entry.i"))
    per_call = records.groupBy(TX, "trace_id").agg(F.first("path").alias("path"), F.max(broken).alias("_broken"))
    length = F.size("path")
    root_len = F.coalesce(F.col("_broken"), F.least(length, F.lit(2)))
    return per_call.select(
        "trace_id",
        F.array_join(F.slice("path", 1, root_len), paths.SEPARATOR).alias("root_id"),
        (length - root_len).cast("bigint").alias("depth"),
    )


def order_call_paths(prepared: DataFrame) -> DataFrame:
    """Position of each call in its block when paths are sorted as text,
    segment by segment, a path before any longer path it prefixes.  The chain
    bounds the calls of a block."""
    place = F.row_number().over(Window.partitionBy("block_number").orderBy("path", "trace_id"))
    return prepared.select("trace_id", "block_number", place.cast("bigint").alias("position"))

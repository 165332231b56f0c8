"""Analyses over the attribution's intermediate tables: activity profiles,
call graphs, builtin mix, storage footprint, fee trends and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeshare.functions import paths
from feeshare.functions.addresses import normalized, storage_key
from feeshare.functions.gas import BUILTIN_GAS_WEIGHTS, builtin_weight
from feeshare.functions.paths import block_bucket

BUCKET_WIDTH = 1000


def contract_activity_summary(exclusive: DataFrame, counts: DataFrame) -> DataFrame:
    """Per contract: calls and own steps, blocks called and written, storage
    writes, and the first and last block with either."""
    calls = exclusive.groupBy("contract").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("individual_steps").alias("own_steps"),
        F.count_distinct("block_number").alias("blocks_called"),
        F.min("block_number").alias("_c_first"),
        F.max("block_number").alias("_c_last"),
    )
    writes = counts.groupBy("contract").agg(
        F.count_distinct("block_number").alias("blocks_written"),
        F.sum("updates_per_block").alias("storage_updates"),
        F.min("block_number").alias("_w_first"),
        F.max("block_number").alias("_w_last"),
    )
    zero = F.lit(0).cast("bigint")
    return calls.join(writes, "contract", "full").select(
        "contract",
        F.coalesce(F.col("calls").cast("bigint"), zero).alias("calls"),
        F.coalesce(F.col("own_steps").cast("bigint"), zero).alias("own_steps"),
        F.coalesce(F.col("blocks_called").cast("bigint"), zero).alias("blocks_called"),
        F.coalesce(F.col("blocks_written").cast("bigint"), zero).alias("blocks_written"),
        F.coalesce(F.col("storage_updates").cast("bigint"), zero).alias("storage_updates"),
        F.least("_c_first", "_w_first").alias("first_block"),
        F.greatest("_c_last", "_w_last").alias("last_block"),
    )


def function_step_usage(exclusive: DataFrame) -> DataFrame:
    """Calls, own steps and blocks per contract and entry point."""
    return exclusive.groupBy("contract", "function").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.sum("individual_steps").cast("bigint").alias("own_steps"),
        F.count_distinct("block_number").cast("bigint").alias("blocks"),
    )


def caller_contract_edges(exclusive: DataFrame) -> DataFrame:
    """Weighted call graph between normalized callers and contracts."""
    return exclusive.groupBy(normalized("caller").alias("caller"), F.col("contract")).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.sum("individual_steps").cast("bigint").alias("callee_steps"),
        F.count_distinct("block_number").cast("bigint").alias("blocks"),
    )


def address_spelling_conflicts(raw_addresses: DataFrame) -> DataFrame:
    """Normalized addresses written in more than one raw way.

    ``raw_addresses`` has one column ``raw``.  Raw values are reduced to
    distinct spellings before grouping, so only a handful of rows reach each
    address."""
    spellings = raw_addresses.where(F.col("raw").isNotNull()).distinct()
    return (
        spellings.withColumn("address", normalized("raw"))
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sort_array(F.collect_list("raw")).alias("variants"))
        .where(F.col("spellings") > 1)
    )


def unknown_builtins(flat: DataFrame, weights: dict | None = None) -> DataFrame:
    """Builtin names without a gas price, with their use."""
    priced = list((BUILTIN_GAS_WEIGHTS if weights is None else weights).keys())
    return (
        flat.where(~F.col("builtin").isin(*priced) | F.col("builtin").isNull())
        .groupBy("builtin")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("transactions"),
            F.sum("count").cast("bigint").alias("total_count"),
            F.count_distinct("block_number").cast("bigint").alias("blocks"),
        )
    )


def builtin_mix_by_bucket(flat: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Use and gas of each builtin per bucket of blocks."""
    agg = flat.groupBy(block_bucket("block_number", width).alias("bucket"), "builtin").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("count").cast("bigint").alias("total_count"),
    )
    return agg.select(
        "bucket",
        "builtin",
        "transactions",
        "total_count",
        (builtin_weight("builtin") * F.col("total_count")).cast("decimal(38,2)").alias("gas"),
    )


def storage_keys_per_contract(raw_updates: DataFrame) -> DataFrame:
    """Distinct storage keys, entries and blocks per normalized contract.

    ``raw_updates`` is each block's state update with the diffs as stored."""
    entries = raw_updates.select("block_number", F.explode("diffs").alias("d")).select(
        "block_number",
        normalized(F.col("d.address")).alias("contract"),
        F.explode("d.storage_entries").alias("e"),
    )
    return entries.groupBy("contract").agg(
        F.count_distinct(storage_key(F.col("e.key"))).cast("bigint").alias("distinct_keys"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count_distinct("block_number").cast("bigint").alias("blocks"),
    )


def transaction_call_summary(exclusive: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per transaction id (block and index): calls, depth, own and detached
    steps, and the fee of the transaction with that hash."""
    detached = paths.is_detached("trace_id")
    per_tx = exclusive.groupBy(paths.transaction_id("trace_id").alias("tx_id")).agg(
        F.min("block_number").alias("block_number"),
        F.min("tx_hash").alias("tx_hash"),
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        (F.max(F.size(paths.path("trace_id"))) - 2).cast("bigint").alias("max_depth"),
        F.sum(F.when(~detached, F.col("individual_steps"))).cast("bigint").alias("own_steps"),
        F.sum(F.when(detached, F.col("individual_steps"))).cast("bigint").alias("detached_steps"),
    )
    fees = transactions.select("tx_hash", "actual_fee").dropDuplicates(["tx_hash"])
    return per_tx.join(fees, "tx_hash", "left").select(
        "tx_id", "block_number", "tx_hash", "calls", "max_depth", "own_steps", "detached_steps", "actual_fee"
    )


def tx_steps_reconciliation(transactions: DataFrame, prepared: DataFrame) -> DataFrame:
    """Steps reported per transaction against the steps of its top-level
    calls (two segments, or three ending in ``v`` or ``f``)."""
    size = F.size("path")
    top_level = (size == 2) | ((size == 3) & F.element_at("path", -1).isin(*paths.DETACHED_SEGMENTS))
    traced = prepared.groupBy("tx_hash").agg(
        F.sum(F.when(top_level, F.col("steps"))).cast("bigint").alias("traced"),
        F.min("block_number").alias("_t_block"),
    )
    reported = transactions.select("tx_hash", F.col("block_number").alias("_r_block"), F.col("n_steps").alias("reported"))
    joined = reported.join(traced, "tx_hash", "full")
    return joined.select(
        "tx_hash",
        F.coalesce("_r_block", "_t_block").alias("block_number"),
        "reported",
        "traced",
        (F.col("traced") - F.col("reported")).alias("difference"),
        F.coalesce(F.col("traced") == F.col("reported"), F.lit(False)).alias("matches"),
    )


def _cell_fee() -> F.Column:
    l1, l2 = F.col("l1_fee_per_contract_per_block"), F.col("l2_fee_per_contract_per_block")
    return F.when(l1.isNotNull() | l2.isNotNull(), F.coalesce(l1, F.lit(0)) + F.coalesce(l2, F.lit(0))).cast("decimal(38,0)")


def top_contracts_per_block(cells: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` contracts with the largest fee in each block.

    The row-number filter is planned as a window group limit, which keeps at
    most ``k`` rows per block in each map-side partition before the shuffle."""
    fees = cells.select("block_number", "contract", _cell_fee().alias("fee")).where(F.col("fee").isNotNull())
    w = Window.partitionBy("block_number").orderBy(F.col("fee").desc(), F.col("contract").asc())
    return (
        fees.withColumn("place", F.row_number().over(w).cast("bigint"))
        .where(F.col("place") <= k)
        .select("block_number", "place", "contract", "fee")
    )


def contract_fee_by_bucket(cells: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Exact fee sums per bucket of blocks and contract."""
    return cells.groupBy(block_bucket("block_number", width).alias("bucket"), "contract").agg(
        F.count(F.lit(1)).cast("bigint").alias("blocks"),
        F.sum("l1_fee_per_contract_per_block").cast("decimal(38,0)").alias("l1_fee"),
        F.sum("l2_fee_per_contract_per_block").cast("decimal(38,0)").alias("l2_fee"),
    )


def top_contract_per_bucket(by_bucket: DataFrame) -> DataFrame:
    """The contract with the largest fee per bucket (ties: lower address),
    with the bucket's total.  One aggregate with map-side partials."""
    l1, l2 = F.col("l1_fee"), F.col("l2_fee")
    totals = by_bucket.select(
        "bucket",
        "contract",
        F.when(l1.isNotNull() | l2.isNotNull(), F.coalesce(l1, F.lit(0)) + F.coalesce(l2, F.lit(0)))
        .cast("decimal(38,0)")
        .alias("total"),
    ).where(F.col("total").isNotNull())
    best = F.min_by(F.struct("contract", "total"), F.struct((-F.col("total")).alias("t"), F.col("contract").alias("c")))
    return totals.groupBy("bucket").agg(best.alias("_b"), F.sum("total").cast("decimal(38,0)").alias("bucket_fee")).select(
        "bucket", F.col("_b.contract").alias("contract"), F.col("_b.total").alias("total_fee"), "bucket_fee"
    )


def fee_share_concentration(eth: DataFrame, top: DataFrame, ks=(1, 10, 100, 1000, 10000)) -> DataFrame:
    """Share of all attributed fees held by the top ``k`` contracts.

    ``eth`` is every contract with ``fee_per_contract``; ``top`` the ranking
    bounded by the largest ``k``.  One aggregate over all contracts gives the
    total and every top sum."""
    ranks = top.where(F.col("fee_per_contract").isNotNull()).select("contract", "rank")
    fees = eth.where(F.col("fee_per_contract").isNotNull()).join(ranks, "contract", "left")
    # Ranks among non-null fees equal the ranking's, since nulls sort last.
    aggs = [F.sum("fee_per_contract").alias("_total")]
    for k in ks:
        inside = F.col("rank") <= F.lit(k)
        aggs += [
            F.sum(F.when(inside, F.col("fee_per_contract"))).alias(f"_s{k}"),
            F.count(F.when(inside, True)).alias(f"_c{k}"),
        ]
    row = fees.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).cast("bigint").alias("k"),
                    F.col(f"_c{k}").cast("bigint").alias("contracts"),
                    F.coalesce(F.col(f"_s{k}"), F.lit(0.0)).alias("top_fee_eth"),
                )
                for k in ks
            ]
        )
    )
    return row.select(stacked.alias("r"), "_total").select(
        "r.k",
        "r.contracts",
        "r.top_fee_eth",
        F.when(F.col("_total") != 0, F.col("r.top_fee_eth") / F.col("_total")).alias("share"),
    )


def approx_distinct_contracts(prepared: DataFrame, width: int = BUCKET_WIDTH, rsd: float = 0.01) -> DataFrame:
    """Calls and an estimate of distinct contracts per bucket of blocks
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return prepared.groupBy(block_bucket("block_number", width).alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.approx_count_distinct("contract", rsd).cast("bigint").alias("distinct_contracts"),
    )


def approx_fee_quantiles(fees: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the fee per contract, in ETH.

    The sketch returns values of the input whose rank is within ``n /
    accuracy`` of the requested one."""
    l1, l2 = F.col("l1_fee_per_contract"), F.col("l2_fee_per_contract")
    fee = F.when(l1.isNotNull() | l2.isNotNull(), F.coalesce(l1, F.lit(0)) + F.coalesce(l2, F.lit(0))).cast("decimal(38,0)")
    values = fees.select(fee.alias("fee")).where(F.col("fee").isNotNull())
    row = values.agg(
        F.percentile_approx("fee", list(qs), accuracy).alias("_q"), F.count(F.lit(1)).cast("bigint").alias("contracts")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_q").alias("v"))
    return row.select(F.explode(pairs).alias("p"), "contracts").select(
        F.col("p.q").alias("q"), (F.col("p.v").cast("double") / F.lit(1e18)).alias("fee_eth"), "contracts"
    )

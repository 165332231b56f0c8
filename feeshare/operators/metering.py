"""Metering: storage writes, builtin usage, block fees and step totals.

Block totals are windows over per-contract rows, of which the chain bounds the
number in a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeshare.functions.gas import GAS_TYPE, builtin_weight
from feeshare.sources.state_updates import block_state_updates


def storage_update_counts(payloads: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Storage writes per block and normalized contract, from each block's
    state update; contracts whose entries sum to 0 (nonce-only diffs) give no
    row."""
    return count_storage_writes(block_state_updates(payloads, start, end))


def count_storage_writes(updates: DataFrame) -> DataFrame:
    """``storage_update_counts`` from chosen state updates (one row per block
    with parsed ``diffs``)."""
    diffs = updates.select("block_number", F.explode("diffs").alias("d"))
    return (
        diffs.groupBy("block_number", F.col("d.address").alias("contract"))
        .agg(F.sum("d.entries").cast("bigint").alias("updates_per_block"))
        .where(F.col("updates_per_block") > 0)
    )


def flatten_builtins(transactions: DataFrame) -> DataFrame:
    """One row per transaction and builtin counter; a null or empty map gives
    no row.  ``transactions`` is one row per transaction."""
    return transactions.select(
        "block_number", "tx_hash", F.explode("builtins").alias("builtin", "count")
    ).select("block_number", "tx_hash", "builtin", F.col("count").cast("bigint").alias("count"))


def builtin_gas_per_block(flat: DataFrame, weights: dict | None = None) -> DataFrame:
    """Gas of each block's builtin usage: the sum of weight times count, exact
    to two decimals.  Unpriced names and null counts add nothing; a block
    where nothing is priced gets null."""
    gas = (builtin_weight("builtin", weights) * F.col("count")).cast(GAS_TYPE)
    return flat.groupBy("block_number").agg(F.sum(gas).cast(GAS_TYPE).alias("builtin_gas"))


def block_fees(transactions: DataFrame) -> DataFrame:
    """Exact sum of fees per block in wei (decimal, beyond 64 bits); null when
    every fee of the block is null."""
    return transactions.groupBy("block_number").agg(
        F.sum("actual_fee").cast("decimal(38,0)").alias("block_fee")
    )


def block_charges(transactions: DataFrame, weights: dict | None = None) -> DataFrame:
    """``block_fees`` and ``builtin_gas_per_block`` in one pass, one row per
    block; ``has_builtins`` is false where no transaction has a counter."""
    flat = transactions.select("block_number", "actual_fee", F.posexplode_outer("builtins").alias("at", "builtin", "count"))
    gas = (builtin_weight("builtin", weights) * F.col("count").cast("bigint")).cast(GAS_TYPE)
    return flat.groupBy("block_number").agg(
        F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("actual_fee"))).cast("decimal(38,0)").alias("block_fee"),
        F.sum(gas).cast(GAS_TYPE).alias("builtin_gas"),
        F.max(F.col("at").isNotNull()).alias("has_builtins"),
    )


def steps_per_contract_block(exclusive: DataFrame) -> DataFrame:
    """Own steps per block and normalized contract, with the block total.
    Validation and fee calls and negative values are included."""
    per_contract = exclusive.groupBy("block_number", "contract").agg(
        F.sum("individual_steps").cast("bigint").alias("steps_per_contract")
    )
    return with_block_totals(per_contract, {"steps_per_block": "steps_per_contract"})


def diffs_per_contract_block(counts: DataFrame) -> DataFrame:
    """Each contract's storage writes per block with the block's total."""
    per_contract = counts.select(
        "block_number", "contract", F.col("updates_per_block").alias("diffs_per_contract")
    )
    return with_block_totals(per_contract, {"diffs_per_block": "diffs_per_contract"})


def with_block_totals(rows: DataFrame, totals: dict[str, str]) -> DataFrame:
    """``rows`` with, per entry ``name: column``, the block's sum of
    ``column`` as ``name``."""
    block = Window.partitionBy("block_number")
    return rows.select("*", *[F.sum(column).over(block).cast("bigint").alias(name) for name, column in totals.items()])

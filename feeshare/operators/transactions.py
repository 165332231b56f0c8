"""Fees seen from the transactions that paid them and the calls that users made.

A block's fee is attributed as a whole, so each transaction's fee splits between
storage and computation as its block's does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.functions import paths
from feeshare.functions.addresses import normalized
from feeshare.operators.attribution import COUNT_TYPE, WEI, WEI_PER_ETH, computation_part, computation_share, exact_part
from feeshare.operators.calltree import TX


def usage_by_transaction(calls: DataFrame) -> DataFrame:
    """Own steps per transaction and contract, with who may have paid.

    ``fee_payer`` is the caller of the fee call and ``called`` the contract of
    the outermost call, each on the row that holds it; the smallest of several.
    """
    p = paths.path("trace_id")
    fee_call = (F.size(p) == 3) & (F.element_at(p, -1) == "f")
    return calls.groupBy("block_number", "tx_hash", "contract").agg(
        F.sum("individual_steps").cast("bigint").alias("steps_per_contract"),
        F.min(F.when(fee_call, normalized("caller"))).alias("fee_payer"),
        F.min(F.when(F.size(p) == 2, F.col("contract"))).alias("called"),
    )


def fee_cells_by_transaction(transactions: DataFrame, usage: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every paid fee, split between storage and computation, with its payer.

    ``usage`` is ``usage_by_transaction``, ``blocks`` the totals and charges of
    each block.  The payer is the caller of the fee call or, without one, the
    contract called first.
    """
    payers = usage.where("fee_payer IS NOT NULL OR called IS NOT NULL").groupBy("tx_hash").agg(
        F.coalesce(F.min("fee_payer"), F.min("called")).alias("payer")
    )
    paid = transactions.where("actual_fee <> 0").select("block_number", "tx_hash", F.col("actual_fee").alias("fee"))
    split = paid.join(blocks, "block_number", "left").withColumn("l2_fee", computation_part(F.col("fee")))
    return split.join(payers, "tx_hash", "left").select(
        "block_number", "tx_hash", "payer", "fee", (F.col("fee") - F.col("l2_fee")).cast(WEI).alias("l1_fee"), "l2_fee"
    )


def contract_payer_concentration(cells: DataFrame, usage: DataFrame) -> DataFrame:
    """How many accounts pay for each contract's computation, and the largest.

    Each transaction's computation fee is shared among the contracts it ran in
    proportion to their own steps.  Sums run per contract and payer first, so a
    contract that every transaction calls is never one task's work.
    """
    steps = usage.groupBy("tx_hash", "contract").agg(F.sum("steps_per_contract").alias("steps"))
    totals = steps.groupBy("tx_hash").agg(F.sum("steps").alias("all_steps")).where("all_steps > 0")
    fees = cells.where("l2_fee IS NOT NULL").select("tx_hash", "payer", "l2_fee")
    amounts = steps.join(fees.join(totals, "tx_hash"), "tx_hash").select(
        "contract", "payer", exact_part(F.col("l2_fee"), F.col("steps"), F.col("all_steps"), COUNT_TYPE).alias("amount")
    )
    by_payer = amounts.groupBy("contract", "payer").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(WEI).alias("amount"))
    largest = F.struct((-F.col("amount")).alias("least"), F.col("payer").isNull().alias("unknown"), "payer")
    per_contract = by_payer.groupBy("contract").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum("amount").cast(WEI).alias("l2_fee"),
        F.count(F.lit(1)).cast("bigint").alias("payers"),
        F.min(largest).alias("top"),
    )
    top_fee = (-F.col("top.least")).cast(WEI)
    share = F.when(F.col("l2_fee") > 0, top_fee.cast("double") / F.col("l2_fee").cast("double"))
    return per_contract.select(
        "contract", "transactions", "l2_fee", "payers", F.col("top.payer").alias("top_payer"), top_fee.alias("top_fee"), share.alias("top_share")
    )


def usage_by_entry(calls: DataFrame) -> DataFrame:
    """Own steps per entry call and contract.

    A user's call is the first below its transaction, so an entry call's id has
    three segments, or two for the transaction's outermost call.  It is found by
    its id alone: calls missing in between do not matter.  ``calls`` are own
    steps partitioned by transaction, which this keeps.
    """
    entry = F.array_join(F.slice(paths.path("trace_id"), 1, 3), paths.SEPARATOR)
    return calls.withColumn("entry", entry).groupBy(TX, "entry", "block_number", "contract").agg(
        F.sum("individual_steps").cast("bigint").alias("steps_per_contract"),
        F.count(F.lit(1)).alias("calls"),
        F.max(F.when(F.col("trace_id") == F.col("entry"), F.col("contract"))).alias("entry_contract"),
    )


def entry_contract_fees(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Computation fees of everything that calls to a contract set off.

    ``entries`` is ``usage_by_entry``, ``blocks`` the totals and charges of each
    block.  Calls whose entry call is missing share one row without a contract.
    """
    share = computation_share()
    prices = blocks.where(F.col("steps_per_block") != 0).select(
        "block_number", (F.col("block_fee").cast("double") * share / F.col("steps_per_block") / F.lit(WEI_PER_ETH)).alias("eth_per_step")
    ).where("eth_per_step IS NOT NULL")
    per_entry = entries.groupBy(TX, "entry", "block_number").agg(
        F.max("entry_contract").alias("contract"), F.sum("steps_per_contract").alias("steps"), F.sum("calls").alias("calls")
    )
    per_transaction = per_entry.join(prices, "block_number").groupBy("contract", TX).agg(
        F.sum("calls").alias("calls"), F.sum(F.col("steps") * F.col("eth_per_step")).alias("l2_fee_eth")
    )
    return per_transaction.groupBy("contract").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"), F.sum("calls").cast("bigint").alias("calls"), F.sum("l2_fee_eth").alias("l2_fee_eth")
    )

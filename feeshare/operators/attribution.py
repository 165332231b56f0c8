"""Fee attribution.

In one block, contract ``c`` has ``s`` own steps and ``d`` storage writes;
``S``, ``D`` are the block sums, ``W`` the number of contracts that wrote,
``B`` the builtin gas and ``F`` the block fee.

    G2 = B + gas_per_step * S            computation gas (exact decimal)
    G1 = gas_per_diff * (D + W)          storage gas
    L2 = F * G2 / (G1 + G2), L2(c) = L2 * s / S
    L1 = F - L2,             L1(c) = L1 * (d + 1) / (D + W), or 0 when d = 0

Amounts are decimals throughout.  ``L2`` and each contract's amount are rounded
to whole wei, so a block's amounts differ from its fee by rounding alone.
Proportions, which reports show, are doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeshare.functions.gas import GAS_PER_DIFF, GAS_PER_STEP, PRICE_TYPE, exact
from feeshare.functions.ranking import ranked

WEI_PER_ETH = 1e18
WEI = "decimal(38,0)"
# Widths whose products fit a decimal: a block's fee in wei, its gas, and its steps or writes.
FEE_TYPE = "decimal(24,0)"
GAS_SHARE_TYPE = "decimal(18,6)"
COUNT_TYPE = "decimal(14,0)"


def merge_usage(steps: DataFrame, diffs: DataFrame, summed: bool = False) -> DataFrame:
    """Steps and diffs summed per block and contract, keeping contracts that
    have only one of the two (0 for the missing side).

    Sides that are ``summed`` per block and contract already gain nothing from
    partial sums; they are shuffled by block, as the block totals need them."""
    none = F.lit(0).cast("bigint")
    s = steps.select("block_number", "contract", "steps_per_contract", none.alias("diffs_per_contract"))
    d = diffs.select("block_number", "contract", none.alias("steps_per_contract"), "diffs_per_contract")
    total = lambda name: F.coalesce(F.sum(name), none).cast("bigint").alias(name)
    rows = s.unionByName(d)
    rows = rows.repartition("block_number") if summed else rows
    return rows.groupBy("block_number", "contract").agg(total("steps_per_contract"), total("diffs_per_contract"))


def block_usage(usage: DataFrame, fees: DataFrame, how: str = "inner") -> DataFrame:
    """Merged usage with block totals, the number of contracts that wrote
    storage, the block fee and whatever else ``fees`` has per block; blocks
    without a fee row are dropped, or kept with a ``left`` join."""
    block = Window.partitionBy("block_number")
    totals = usage.select(
        "block_number",
        "contract",
        "steps_per_contract",
        "diffs_per_contract",
        F.sum("steps_per_contract").over(block).cast("bigint").alias("steps_per_block"),
        F.sum("diffs_per_contract").over(block).cast("bigint").alias("diffs_per_block"),
        F.count(F.when(F.col("diffs_per_contract") != 0, True)).over(block).cast("bigint").alias("contracts_per_block"),
    )
    return totals.join(fees, "block_number", how)


def block_totals(usage: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per block with the totals of ``block_usage`` and whatever
    ``charges`` has per block; only blocks that have both."""
    totals = usage.groupBy("block_number").agg(
        F.sum("steps_per_contract").cast("bigint").alias("steps_per_block"),
        F.sum("diffs_per_contract").cast("bigint").alias("diffs_per_block"),
        F.count(F.when(F.col("diffs_per_contract") != 0, True)).cast("bigint").alias("contracts_per_block"),
    )
    return totals.join(charges, "block_number")


def _gas(gas_per_step, gas_per_diff):
    g2 = F.col("builtin_gas") + exact(gas_per_step) * F.col("steps_per_block")
    g1 = exact(gas_per_diff) * (F.col("diffs_per_block") + F.col("contracts_per_block"))
    return g2, g1


def computation_share(gas_per_step=GAS_PER_STEP, gas_per_diff=GAS_PER_DIFF) -> F.Column:
    """The proportion of its fee that a block spent on computation; null when
    the builtin gas is null or the total gas is 0."""
    g2, g1 = _gas(gas_per_step, gas_per_diff)
    ok = F.col("builtin_gas").isNotNull() & (g1 + g2 != 0)
    return F.when(ok, g2.cast("double") / (g1 + g2).cast("double"))


def resource_shares(usage: DataFrame, gas_per_step=GAS_PER_STEP, gas_per_diff=GAS_PER_DIFF) -> DataFrame:
    """Each block's split between computation and storage, in proportion to
    their gas; null when the builtin gas is null or the total gas is 0.
    ``usage`` is block usage with the block's ``builtin_gas``."""
    g2, g1 = _gas(gas_per_step, gas_per_diff)
    total = g1 + g2
    ok = F.col("builtin_gas").isNotNull() & (total != 0)
    return usage.select(
        *usage.columns,
        F.when(ok, g2.cast("double") / total.cast("double")).alias("fee_proportion_per_block_steps"),
        F.when(ok, g1.cast("double") / total.cast("double")).alias("fee_proportion_per_block_diffs"),
    )


def contract_shares(shares: DataFrame) -> DataFrame:
    """Each contract's part of the block's computation and storage shares;
    a contract that wrote storage is charged one extra diff."""
    p_steps = F.col("fee_proportion_per_block_steps")
    p_diffs = F.col("fee_proportion_per_block_diffs")
    steps_share = F.when(
        F.col("steps_per_block") != 0,
        p_steps * F.col("steps_per_contract").cast("double") / F.col("steps_per_block").cast("double"),
    )
    diffs_share = F.when(F.col("diffs_per_contract") == 0, F.lit(0.0)).otherwise(
        p_diffs
        * (F.col("diffs_per_contract") + 1).cast("double")
        / (F.col("diffs_per_block") + F.col("contracts_per_block")).cast("double")
    )
    return shares.select(
        *shares.columns,
        steps_share.alias("fee_proportion_per_contract_steps"),
        diffs_share.alias("fee_proportion_per_contract_diffs"),
    )


def exact_part(amount: F.Column, share: F.Column, whole: F.Column, width: str) -> F.Column:
    """``amount * share / whole``, calculated exactly and rounded once to whole
    wei, halves away from 0; null when ``whole`` is 0.

    A decimal quotient keeps six digits, so the remainder decides about halves."""
    product = amount.cast(FEE_TYPE) * share.cast(width)
    size, by = F.abs(product), F.abs(whole.cast(width))
    down = F.floor(size / by).cast(WEI)
    up = F.when(2 * (size - down * by) >= by, 1).otherwise(0)
    sign = F.when((product < 0) != (whole < 0), -1).otherwise(1)
    return F.when(whole != 0, (sign * (down + up)).cast(WEI))


def _part(amount, share, whole, width: str) -> F.Column:
    """``amount * share / whole`` in whole wei; null when ``whole`` is 0."""
    part = amount.cast(FEE_TYPE) * share.cast(width) / whole.cast(width)
    return F.when(whole != 0, F.round(part, 0).cast(WEI))


def split_fee(gas_per_step, gas_per_diff) -> tuple[F.Column, F.Column]:
    """The block fee's parts for storage (L1) and computation (L2), which add
    up to it; null when the fee or the builtin gas is null or no gas was used."""
    g2, g1 = _gas(gas_per_step, gas_per_diff)
    l2 = _part(F.col("block_fee"), g2, g1 + g2, GAS_SHARE_TYPE)
    return (F.col("block_fee") - l2).cast(WEI), l2


def computation_part(amount: F.Column, gas_per_step=GAS_PER_STEP, gas_per_diff=GAS_PER_DIFF) -> F.Column:
    """The part of ``amount`` that the row's block spent on computation, exactly
    rounded; null where ``resource_shares`` has no proportions."""
    g2, g1 = _gas(gas_per_step, gas_per_diff)
    return exact_part(amount, g2, g1 + g2, GAS_SHARE_TYPE)


def contract_amounts(gas_per_step, gas_per_diff) -> tuple[F.Column, F.Column]:
    """A contract's part of its block's fee for storage (L1) and computation
    (L2); null when the block's is, or when the block has no steps."""
    l1, l2 = split_fee(gas_per_step, gas_per_diff)
    writes = F.col("diffs_per_block") + F.col("contracts_per_block")
    none = F.when(F.col("block_fee").isNotNull(), F.lit(0).cast(WEI))
    stored = F.when(F.col("diffs_per_contract") == 0, none).otherwise(_part(l1, F.col("diffs_per_contract") + 1, writes, COUNT_TYPE))
    return stored, _part(l2, F.col("steps_per_contract"), F.col("steps_per_block"), COUNT_TYPE)


def fees_per_contract_block(usage: DataFrame, gas_per_step=GAS_PER_STEP, gas_per_diff=GAS_PER_DIFF) -> DataFrame:
    """Wei amounts per block and contract for storage (L1) and computation
    (L2), from block usage with the block's ``builtin_gas``."""
    l1, l2 = contract_amounts(gas_per_step, gas_per_diff)
    return usage.select(
        "block_number", "contract", l1.alias("l1_fee_per_contract_per_block"), l2.alias("l2_fee_per_contract_per_block")
    )


def fees_per_contract(cells: DataFrame) -> DataFrame:
    """Exact wei totals per contract over all blocks; null when all of a
    contract's amounts are null.  A popular contract is absorbed by partial
    aggregation."""
    return cells.groupBy("contract").agg(
        F.sum("l1_fee_per_contract_per_block").cast(WEI).alias("l1_fee_per_contract"),
        F.sum("l2_fee_per_contract_per_block").cast(WEI).alias("l2_fee_per_contract"),
    )


def fees_under_prices(usage: DataFrame, prices) -> DataFrame:
    """Fees per contract under each ``(gas_per_step, gas_per_diff)`` pair, from
    block usage with the block's ``builtin_gas``.

    The pairs are a parameter, not data: every block-usage row is repeated
    once per pair (a generator, not a join) and one aggregate by pair and
    contract gives all totals, so the usage is read and shuffled once however
    many pairs are priced.  Gas stays exact, so each pair's amounts equal a
    run with that pair alone."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(float(step)).alias("gas_per_step"),
                    F.lit(float(diff)).alias("gas_per_diff"),
                    F.lit(Decimal(str(step))).cast(PRICE_TYPE).alias("_step"),
                    F.lit(Decimal(str(diff))).cast(PRICE_TYPE).alias("_diff"),
                )
                for step, diff in prices
            ]
        )
    )
    priced = usage.select("*", pairs.alias("_pair")).select(*usage.columns, "_pair.*")
    l1, l2 = contract_amounts(F.col("_step"), F.col("_diff"))
    cells = priced.select("gas_per_step", "gas_per_diff", "contract", l1.alias("l1"), l2.alias("l2"))
    return cells.groupBy("gas_per_step", "gas_per_diff", "contract").agg(
        F.sum("l1").cast(WEI).alias("l1_fee_per_contract"),
        F.sum("l2").cast(WEI).alias("l2_fee_per_contract"),
    )


def top_per_pair(fees: DataFrame, k: int) -> DataFrame:
    """The first ``k`` contracts of each price pair in ranking order.

    The row-number filter is planned as a window group limit, so at most
    ``k`` rows per pair leave each map-side partition."""
    l1 = F.col("l1_fee_per_contract").cast("double") / F.lit(WEI_PER_ETH)
    l2 = F.col("l2_fee_per_contract").cast("double") / F.lit(WEI_PER_ETH)
    eth = fees.select("gas_per_step", "gas_per_diff", "contract", (l1 + l2).alias("fee_per_contract"))
    w = Window.partitionBy("gas_per_step", "gas_per_diff").orderBy(*rank_order())
    return eth.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def in_eth(fees: DataFrame) -> DataFrame:
    l1 = F.col("l1_fee_per_contract").cast("double") / F.lit(WEI_PER_ETH)
    l2 = F.col("l2_fee_per_contract").cast("double") / F.lit(WEI_PER_ETH)
    return fees.select(
        "contract",
        l1.alias("l1_fee_per_contract_eth"),
        l2.alias("l2_fee_per_contract_eth"),
        (l1 + l2).alias("fee_per_contract"),
    )


def rank_order() -> list:
    """Fee descending, nulls last, ties by address."""
    return [F.col("fee_per_contract").desc_nulls_last(), F.col("contract").asc_nulls_last()]


def rank_contracts(fees: DataFrame, k: int | None = 10_000) -> DataFrame:
    """Contracts by total fee in ETH, descending, nulls last, ties by address;
    the first ``k`` (all when ``k`` is None)."""
    out = ranked(in_eth(fees), rank_order(), k, "rank")
    return out.select(
        "rank", "contract", "l1_fee_per_contract_eth", "l2_fee_per_contract_eth", "fee_per_contract"
    )


def payout_allocations(ranking: DataFrame, rate: float = 0.10, minimum: float = 0.0, k: int | None = 10_000) -> DataFrame:
    """A flat share of each ranked contract's fee, listed largest first down
    to the cut-off; the first ``k`` (all when ``k`` is None)."""
    alloc = ranking.where(F.col("fee_per_contract").isNotNull()).select(
        "contract", (F.lit(rate) * F.col("fee_per_contract")).alias("allocation_eth")
    ).where(F.col("allocation_eth") >= F.lit(minimum))
    order = [F.col("allocation_eth").desc(), F.col("contract").asc()]
    return ranked(alloc, order, k, "position").select("position", "contract", "allocation_eth")


def block_fee_split(shares: DataFrame, gas_per_step=GAS_PER_STEP, gas_per_diff=GAS_PER_DIFF) -> DataFrame:
    """Per block: the gas of each resource, the fee split in wei and the
    price of one unit of gas."""
    blocks = shares.select(
        "block_number",
        "block_fee",
        "builtin_gas",
        "steps_per_block",
        "diffs_per_block",
        "contracts_per_block",
    ).dropDuplicates(["block_number"])
    step_gas = (exact(gas_per_step) * F.col("steps_per_block")).cast("decimal(38,2)")
    storage_gas = (exact(gas_per_diff) * (F.col("diffs_per_block") + F.col("contracts_per_block"))).cast("bigint")
    denominator = F.col("builtin_gas") + step_gas + storage_gas
    l1, l2 = split_fee(gas_per_step, gas_per_diff)
    return blocks.select(
        "block_number",
        "block_fee",
        "builtin_gas",
        step_gas.alias("step_gas"),
        storage_gas.alias("storage_gas"),
        l1.alias("l1_fee"),
        l2.alias("l2_fee"),
        F.when(denominator != 0, F.col("block_fee").cast("double") / denominator.cast("double")).alias("wei_per_gas"),
    )

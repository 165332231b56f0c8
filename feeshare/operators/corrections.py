"""Fees and payouts that change when better input arrives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeshare.functions.gas import GAS_PER_DIFF, GAS_PER_STEP
from feeshare.operators.attribution import WEI, WEI_PER_ETH, contract_amounts

#: What a contract used in a block, before and after a correction.
USAGE = ("steps_before", "steps_after", "diffs_before", "diffs_after")


def two_fetches(parsed: DataFrame) -> DataFrame:
    """Each block's diffs as first fetched and as known by now.

    ``first_diffs`` are those of the earliest fetch, null when that one is not
    valid; ``diffs`` those of the latest valid fetch.  ``parsed`` is one row per
    fetch, as ``parse_state_updates`` gives it; it is read once.
    """
    at = F.struct("fetched_at", "fetch_id")
    valid_at = F.when(F.col("valid"), at)
    # Wrapped, as an invalid fetch has null diffs.
    return parsed.groupBy("block_number").agg(
        F.min_by(F.struct("diffs"), at)["diffs"].alias("first_diffs"), F.max_by(F.struct("diffs"), valid_at)["diffs"].alias("diffs")
    )


def writes_of_both(fetches: DataFrame) -> DataFrame:
    """Every diff of ``two_fetches`` with its writes: those first fetched in
    ``diffs_before``, those known by now in ``diffs_after``."""
    none = F.lit(0).cast("bigint")

    def writes(diffs: str, first: bool):
        row = lambda d: F.struct(
            d["address"].alias("contract"), (d["entries"] if first else none).alias("diffs_before"), (none if first else d["entries"]).alias("diffs_after")
        )
        return F.coalesce(F.transform(F.coalesce(diffs, F.array()), row), F.array())

    both = fetches.select("block_number", F.explode(F.concat(writes("first_diffs", True), writes("diffs", False))).alias("d"))
    return both.select("block_number", "d.*")


def usage_of_both(*parts: DataFrame) -> DataFrame:
    """Usage per block and contract with its block's totals, before and after.

    Each part has ``block_number``, ``contract`` and some of ``USAGE``, at any
    grain within a block; what it lacks counts as 0.
    """
    none = F.lit(0).cast("bigint")
    rows = [p.select("block_number", "contract", *[F.col(c) if c in p.columns else none.alias(c) for c in USAGE]) for p in parts]
    sums = [F.coalesce(F.sum(c), none).cast("bigint").alias(c) for c in USAGE]
    usage = reduce(DataFrame.unionByName, rows).groupBy("block_number", "contract").agg(*sums)
    block = Window.partitionBy("block_number")
    totals = [F.sum(c).over(block).cast("bigint").alias(f"{c}_of_block") for c in USAGE]
    writers = [F.count(F.when(F.col(f"diffs_{side}") != 0, True)).over(block).alias(f"writers_{side}") for side in ("before", "after")]
    return usage.select("*", *totals, *writers)


def _with_fee(usage: DataFrame, side: str, gas_per_step, gas_per_diff) -> DataFrame:
    """``usage`` with the contract's whole fee on one ``side`` under that name."""
    named = {
        "steps_per_contract": f"steps_{side}",
        "diffs_per_contract": f"diffs_{side}",
        "steps_per_block": f"steps_{side}_of_block",
        "diffs_per_block": f"diffs_{side}_of_block",
        "contracts_per_block": f"writers_{side}",
    }
    parts = [F.coalesce(part, F.lit(0).cast(WEI)) for part in contract_amounts(gas_per_step, gas_per_diff)]
    return usage.withColumns({name: F.col(c) for name, c in named.items()}).withColumn(side, (parts[0] + parts[1]).cast(WEI)).drop(*named)


def fee_corrections(
    usage: DataFrame,
    charges: DataFrame,
    names: tuple[str, str],
    least_eth: float,
    rate: float = 1.0,
    gas_per_step=GAS_PER_STEP,
    gas_per_diff=GAS_PER_DIFF,
) -> DataFrame:
    """Contracts whose fee, times ``rate``, was off by at least ``least_eth``.

    ``usage`` is that of ``usage_of_both`` and ``charges`` has each block's fee and
    builtin gas.  Both fees come from one pass over the usage.  Amounts are summed
    in wei; a missing one counts as 0.
    """
    old, new = names
    cells = usage.join(charges, "block_number")
    for side in ("before", "after"):
        cells = _with_fee(cells, side, gas_per_step, gas_per_diff)
    sums = cells.groupBy("contract").agg(*[F.sum(side).cast(WEI).alias(side) for side in ("before", "after")])
    eth = lambda wei: F.lit(rate) * wei.cast("double") / F.lit(WEI_PER_ETH)
    before, after = F.col("before"), F.col("after")
    found = sums.where("before <> after").select("contract", eth(before).alias(old), eth(after).alias(new), eth((after - before).cast(WEI)).alias("correction_eth"))
    return found.where(F.abs("correction_eth") >= least_eth)

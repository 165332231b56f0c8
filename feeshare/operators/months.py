"""Fees by calendar month (UTC), and payouts in monthly rounds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeshare.operators.attribution import WEI, WEI_PER_ETH

# Parts of a wei that a payout rate leaves.
EARNED = "decimal(38,6)"


def month_of(time: Column | str) -> Column:
    """First day of a time's UTC month, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(time) / 86400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def _amounts(cells: DataFrame) -> DataFrame:
    l1, l2 = F.col("l1_fee_per_contract_per_block"), F.col("l2_fee_per_contract_per_block")
    none = F.lit(0).cast(WEI)
    return cells.where(l1.isNotNull() | l2.isNotNull()).select(
        "block_number", "contract", (F.coalesce(l1, none) + F.coalesce(l2, none)).cast(WEI).alias("fee")
    )


def monthly_fees(cells: DataFrame, blocks: DataFrame) -> DataFrame:
    """Fees in wei per contract and month; month null for blocks without a time."""
    times = blocks.select("block_number", month_of("block_time").alias("month"))
    return _amounts(cells).join(times, "block_number", "left").groupBy("month", "contract").agg(F.sum("fee").cast(WEI).alias("fee"))


def undated_fee(monthly: DataFrame) -> DataFrame:
    """One row with the fee in wei that belongs to no month."""
    return monthly.where("month IS NULL").agg(F.coalesce(F.sum("fee"), F.lit(0)).cast(WEI).alias("fee"))


def contract_fee_trend(monthly: DataFrame) -> DataFrame:
    """Each contract's fee by month beside that of the month before.

    A month after which a contract earns nothing is followed by one row with
    fee 0, unless the table ends there.  Fees without a month are left out.
    """
    dated = monthly.where("month IS NOT NULL")
    last = dated.agg(F.max("month").alias("last"))
    none = F.lit(0).cast(WEI)
    now = dated.select("month", "contract", "fee", none.alias("previous"))
    then = dated.select(F.add_months("month", 1).alias("month"), "contract", none.alias("fee"), F.col("fee").alias("previous"))
    # ``last`` is one row.
    rows = now.unionByName(then.join(F.broadcast(last), F.col("month") <= F.col("last")).drop("last"))
    eth = lambda name: F.sum(name).cast("double") / F.lit(WEI_PER_ETH)
    sums = rows.groupBy("month", "contract").agg(eth("fee").alias("fee_eth"), eth("previous").alias("previous_fee_eth"))
    change = F.col("fee_eth") - F.col("previous_fee_eth")
    return sums.select(
        "month", "contract", "fee_eth", "previous_fee_eth", change.alias("change_eth"),
        F.when(F.col("previous_fee_eth") != 0, change / F.col("previous_fee_eth")).alias("change_ratio"),
    )


def monthly_fees_of_all_blocks(cells: DataFrame, blocks: DataFrame) -> DataFrame:
    """``monthly_fees`` where a block without a time takes the month of the
    nearest lower block that has one, or else of the lowest.

    Times never fall as blocks rise, so the first block of each month tells the
    month of any block; one entry per calendar month is broadcast.
    """
    first = blocks.groupBy(month_of("block_time").alias("month")).agg(F.min("block_number").alias("block"))
    starts = first.agg(F.array_sort(F.collect_list(F.struct("block", "month"))).alias("starts")).where(F.size("starts") > 0)
    begun = F.filter("starts", lambda s: s["block"] <= F.col("block_number"))
    month = F.coalesce(F.try_element_at(begun, F.lit(-1))["month"], F.element_at("starts", 1)["month"])
    return _amounts(cells).join(F.broadcast(starts)).groupBy(month.alias("month"), "contract").agg(F.sum("fee").cast(WEI).alias("fee"))


def payout_rounds(monthly: DataFrame, rate: float = 0.10, minimum: float = 0.000135) -> DataFrame:
    """What each contract earns, is paid and carries over in each month.

    A balance is paid whole once it reaches ``minimum`` ETH.  Balances are exact:
    a contract's months are folded in order, at most one entry a calendar month.
    """
    least = F.lit(Decimal(str(minimum)) * 10**18).cast(EARNED)
    earned = (F.col("fee") * F.lit(Decimal(str(rate)))).cast(EARNED)
    months = monthly.groupBy("contract").agg(F.array_sort(F.collect_list(F.struct("month", earned.alias("earned")))).alias("months"))
    nothing = F.lit(0).cast(EARNED)
    round_type = f"array<struct<month:date,earned:{EARNED},paid:{EARNED},carried:{EARNED}>>"

    def add(done: Column, m: Column) -> Column:
        balance = (F.coalesce(F.try_element_at(done, F.lit(-1))["carried"], nothing) + m["earned"]).cast(EARNED)
        paid = F.when(balance >= least, balance).otherwise(nothing)
        entry = F.struct(m["month"].alias("month"), m["earned"].alias("earned"), paid.alias("paid"), (balance - paid).cast(EARNED).alias("carried"))
        return F.concat(done, F.array(entry)).cast(round_type)

    rounds = months.select("contract", F.explode(F.aggregate("months", F.array().cast(round_type), add)).alias("r"))
    eth = lambda name: (F.col(f"r.{name}").cast("double") / F.lit(WEI_PER_ETH)).alias(f"{name}_eth")
    return rounds.select("r.month", "contract", eth("earned"), eth("paid"), eth("carried"))

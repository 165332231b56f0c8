"""Fees per transaction, payer, entry call and month, and payout corrections,
on hand-made blocks."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feeshare.operators import months, transactions
from feeshare.plans import loads
from feeshare.plans.ledger import Ledger
from feeshare.sources import schemas
import builders

GAS = {"pedersen_builtin": 100}


def tx(block: int, index: int) -> str:
    return "0x" + f"{block}f{index}".rjust(64, "0")


def ledger(spark, calls, fees, updates) -> Ledger:
    return Ledger.from_frames(
        spark, builders.traces(spark, calls), builders.txs(spark, fees), builders.payloads(spark, updates)
    )


@pytest.fixture(scope="module")
def paid(spark):
    return ledger(
        spark,
        [
            ("1_0", 100, "0xa"), ("1_0_0", 70, "0xb"), ("1_0_f", 10, "0xfee", "0x0ACC"),
            ("1_1", 50, "0xa"), ("1_1_0_3", 20, "0xc"),  # 1_1_0 is missing
            ("2_0", 30, "0xb"),
        ],
        [(1, tx(1, 0), 1001, GAS), (1, tx(1, 1), 500, None), (1, tx(1, 2), 7, None), (2, tx(2, 0), 9, None), (2, tx(2, 1), 0, None)],
        [(1, 1, 0, builders.state_update({"0xa": 1}))],
    )


def test_fee_cells_add_up_to_the_block_fee(paid):
    rows = {r.tx_hash: r for r in paid.fee_cells_by_transaction.collect()}
    assert {h: r.payer for h, r in rows.items()} == {tx(1, 0): "0xacc", tx(1, 1): "0xa", tx(1, 2): None, tx(2, 0): "0xb"}
    # 32 gas of builtins and 1.8 of steps against two writes at 1024.
    assert rows[tx(1, 0)].l2_fee == round(Decimal(1001) * Decimal("33.8") / Decimal("2081.8"))
    assert all(r.l1_fee + r.l2_fee == r.fee for r in rows.values() if r.block_number == 1)
    assert sum(r.fee for r in rows.values() if r.block_number == 1) == 1508
    assert (rows[tx(2, 0)].l1_fee, rows[tx(2, 0)].l2_fee) == (None, None)


def test_halves_round_up_exactly(spark):
    # 2 gas each way: half of an odd fee, beyond what a double holds.
    led = ledger(spark, [("1_0", 102400, "0xa")], [(1, tx(1, 0), 10**20 + 1, {"pedersen_builtin": 3200})], [(1, 1, 0, builders.state_update({"0xa": 1}))])
    row = led.fee_cells_by_transaction.first()
    assert (row.l1_fee, row.l2_fee) == (5 * 10**19, 5 * 10**19 + 1)


def test_payers_of_a_contract(spark, paid):
    cells = spark.createDataFrame(
        [("t1", "p", 90), ("t2", "q", 30), ("t3", None, 5), ("t4", "q", None), ("t5", "q", 11)], "tx_hash string, payer string, l2_fee long"
    ).withColumn("l2_fee", F.col("l2_fee").cast("decimal(38,0)"))
    usage = spark.createDataFrame(
        [("t1", "a", 2), ("t1", "b", 1), ("t2", "a", 3), ("t3", "b", -1), ("t3", "a", 3), ("t4", "a", 1), ("t5", "b", 0)],
        "tx_hash string, contract string, steps_per_contract long",
    )
    got = {r.contract: tuple(r)[1:] for r in transactions.contract_payer_concentration(cells, usage).collect()}
    # t3 has 2 steps in all: 7.5 rounds to 8 and -2.5 to -3.
    assert got == {"a": (3, 98, 3, "p", 60, 60 / 98), "b": (2, 27, 2, "p", 30, 30 / 27)}


def test_entry_calls_own_what_they_set_off(paid):
    rows = transactions.entry_contract_fees(paid.usage_by_entry, paid.charged_blocks(paid.usage_by_entry)).collect()
    got = {r.contract: (r.transactions, r.calls) for r in rows}
    assert got == {"0xa": (2, 2), "0xb": (1, 1), "0xfee": (1, 1), None: (1, 1)}
    block = paid.block_fees.where("block_number = 1").first().block_fee
    assert sum(r.l2_fee_eth for r in rows) == pytest.approx(float(block) * 33.8 / 2081.8 / 1e18)


def cells(spark, rows):
    return spark.createDataFrame([(b, c, None if x is None else Decimal(x), None if y is None else Decimal(y)) for b, c, x, y in rows], schemas.FEE_CELLS)


def times(spark, rows):
    return spark.createDataFrame([(b, datetime(*t)) for b, t in rows], schemas.BLOCKS)


def test_a_contract_that_stops_earning_shows_one_month_of_0(spark):
    eth = 10**18
    fees = cells(spark, [(1, "a", eth, eth), (2, "b", eth, None), (3, "a", 0, 3 * eth), (4, "b", None, None), (9, "b", eth, eth)])
    blocks = times(spark, [(1, (2023, 1, 31, 23, 59)), (2, (2023, 2, 1)), (3, (2023, 4, 2)), (4, (2023, 5, 1))])
    monthly = months.monthly_fees(fees, blocks)
    assert months.undated_fee(monthly).first().fee == 2 * eth
    got = sorted(tuple(r) for r in months.contract_fee_trend(monthly).collect())
    assert got == [
        (date(2023, 1, 1), "a", 2.0, 0.0, 2.0, None),
        (date(2023, 2, 1), "a", 0.0, 2.0, -2.0, -1.0),
        (date(2023, 2, 1), "b", 1.0, 0.0, 1.0, None),
        (date(2023, 3, 1), "b", 0.0, 1.0, -1.0, -1.0),
        (date(2023, 4, 1), "a", 3.0, 0.0, 3.0, None),
    ]


def test_small_balances_are_carried_until_they_reach_the_minimum(spark, tmp_path):
    eth = 10**18
    fees = cells(spark, [(1, "a", 4 * eth, None), (2, "a", 5 * eth, eth), (3, "a", eth, 0), (4, "b", 20 * eth, 0), (3, "b", None, None)])
    # Block 1 comes before every time, block 3 has none and follows block 2.
    monthly = months.monthly_fees_of_all_blocks(fees, times(spark, [(2, (2023, 3, 9)), (4, (2023, 4, 1))]))
    rounds = loads.pay_rounds(months.payout_rounds(monthly, 0.1, 1.0), loads.Workspace(str(tmp_path)))
    assert sorted(tuple(r) for r in rounds.collect()) == [(date(2023, 3, 1), "a", 1.1, 1.1, 0.0), (date(2023, 4, 1), "b", 2.0, 2.0, 0.0)]
    assert [r.contract for r in spark.read.option("header", True).csv(f"{tmp_path}/payments").orderBy("month").collect()] == ["a", "b"]
    later = months.payout_rounds(spark.createDataFrame([(date(2023, m, 1), "a", Decimal(4 * eth)) for m in (5, 1, 3, 2)], "month date, contract string, fee decimal(38,0)"), 0.1, 1.0)
    assert [(r.month.month, r.paid_eth, r.carried_eth) for r in later.orderBy("month").collect()] == [(1, 0.0, 0.4), (2, 0.0, 0.8), (3, 1.2, 0.0), (5, 0.0, 0.4)]
    assert months.monthly_fees_of_all_blocks(fees, times(spark, []).limit(0)).isEmpty()


def test_only_changed_updates_correct_a_payout(spark):
    a, b = builders.state_update({"0xa": 1}), builders.state_update({"0xb": 1})
    calls, fees = [("1_0", 100, "0xa"), ("2_0", 100, "0xa")], [(1, tx(1, 0), 10**18, GAS), (2, tx(2, 0), 10**18, GAS)]
    same = ledger(spark, calls, fees, [(1, 1, 0, a), (2, 1, 5, a), (3, 2, 0, b), (4, 2, 9, None)])
    assert same.fetch_corrections(0.1, 1e-9).isEmpty()
    # Block 2 failed at first: without writes, its whole fee was computation by 0xa.
    retried = ledger(spark, calls, fees, [(1, 1, 0, a), (3, 2, 0, "cut off"), (4, 2, 9, b)])
    got = {r.contract: r for r in retried.fetch_corrections(0.1, 1e-9).collect()}
    assert got["0xa"].published_eth == pytest.approx(0.2)
    storage = 0.1 * 2048 / (2048 + 33)
    assert got["0xb"].correction_eth == pytest.approx(storage) and got["0xa"].correction_eth == pytest.approx(-storage)


def test_payouts_are_corrected_whatever_the_size_of_partitions(spark):
    # Made-up blocks whose every third update failed at first; small partitions merge unevenly, as large tables' do.
    n = 300
    calls = [(f"{b}_{i}", 100, f"0x{b % 7 + 10 * i:x}") for b in range(1, n + 1) for i in range(1 + b % 3)]
    fees = [(b, tx(b, 0), 10**18, GAS) for b in range(1, n + 1)]
    fetches = [(b, b, 0, "cut off" if b % 3 == 0 else builders.state_update({f"0x{b:x}": 1})) for b in range(1, n + 1)]
    fetches += [(n + b, b, 9, builders.state_update({f"0x{b:x}": 1})) for b in range(3, n + 1, 3)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        frames = builders.traces(spark, calls), builders.txs(spark, fees), builders.payloads(spark, fetches)
        got = Ledger.from_frames(spark, *frames, materialize=True).fetch_corrections(0.1, 1e-9).collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert {f"0x{b:x}" for b in range(3, n + 1, 3)} <= {r.contract for r in got}
    assert abs(sum(r.correction_eth for r in got)) < 1e-9

"""Fee attribution on hand-made blocks."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from feeshare.operators import attribution
from feeshare.operators.audits import fee_loss_by_cause
from feeshare.plans.ledger import Ledger
import builders


def ledger(spark, traces, txs, payloads):
    return Ledger.from_frames(
        spark,
        traces=builders.traces(spark, traces),
        txs=builders.txs(spark, txs),
        payloads=builders.payloads(spark, payloads),
    )


def worked_example(spark):
    return ledger(
        spark,
        [("1_0", 60000, "0x00a"), ("1_1", 20000, "0x00b"), ("2_0", 10000, "0xa")],
        [
            (1, "0x01", 10**18, {"pedersen_builtin": 1000, "range_check_builtin": 1000}),
            (2, "0x02", 5 * 10**17, {"ecdsa_builtin": 1}),
        ],
        [(1, 1, 0, builders.state_update({"0xa": 2, "0xc": 1})), (2, 2, 0, builders.state_update({}))],
    )


def test_worked_example_ranking(spark):
    rows = worked_example(spark).ranking(10).collect()
    got = [(r["contract"], r["l1_fee_per_contract_eth"], r["l2_fee_per_contract_eth"], r["fee_per_contract"]) for r in rows]
    want = [("0xa", 0.48, 0.65, 1.13), ("0xc", 0.32, 0.0, 0.32), ("0xb", 0.0, 0.05, 0.05)]
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-18) for a, b in zip(g[1:], w[1:]))
    assert [r["rank"] for r in rows] == [1, 2, 3]


def test_worked_example_conserves_fees(spark):
    from feeshare.operators.audits import audit_fee_conservation

    led = worked_example(spark)
    row = audit_fee_conservation(led.fees_per_contract, led.block_fees).first()
    assert row["collected"] == Decimal(15 * 10**17)
    assert row["passed"]


def test_shares_sum_to_one(spark):
    led = worked_example(spark)
    sums = led.contract_shares.groupBy("block_number").agg(
        {"fee_proportion_per_contract_steps": "sum", "fee_proportion_per_contract_diffs": "sum"}
    ).collect()
    for r in sums:
        total = r["sum(fee_proportion_per_contract_steps)"] + r["sum(fee_proportion_per_contract_diffs)"]
        assert math.isclose(total, 1.0, rel_tol=1e-12)


def test_unpriced_builtins_leave_computation_unattributed(spark):
    led = ledger(spark, [("3_0", 100, "0xa")], [(3, "0x03", 10**17, {"segment_arena_builtin": 5})], [(1, 3, 0, builders.state_update({}))])
    cell = led.fee_cells.first()
    assert cell["l1_fee_per_contract_per_block"] == 0
    assert cell["l2_fee_per_contract_per_block"] is None
    from feeshare.operators.audits import audit_fee_conservation

    assert not audit_fee_conservation(led.fees_per_contract, led.block_fees).first()["passed"]


def test_block_without_steps(spark):
    led = ledger(spark, [("4_0", 0, "0xb")], [(4, "0x04", 10**17, {"ecdsa_builtin": 100})], [(1, 4, 0, builders.state_update({"0xc": 1}))])
    cells = {r["contract"]: r for r in led.fee_cells.collect()}
    assert cells["0xc"]["l1_fee_per_contract_per_block"] == Decimal(5 * 10**16)
    assert cells["0xc"]["l2_fee_per_contract_per_block"] is None


def test_fees_beyond_64_bits_are_exact(spark):
    led = ledger(spark, [("5_0", 10, "0xa")], [(5, "0x05", 9 * 10**18, {}), (5, "0x06", 9 * 10**18, None)], [])
    assert led.block_fees.first()["block_fee"] == Decimal(18 * 10**18)


def test_large_fee_among_uneven_contracts_loses_nothing(spark):
    fee = 12_345_678_901_234_567_891
    led = ledger(
        spark,
        [("7_0", 999_983, "0xa"), ("7_1", 7, "0xb"), ("7_2", 1, "0xc")],
        [(7, "0x08", fee, {"pedersen_builtin": 3})],
        [(1, 7, 0, builders.state_update({"0xa": 13, "0xd": 1, "0xe": 5}))],
    )
    cells = led.fee_cells.collect()
    total = sum(r["l1_fee_per_contract_per_block"] + r["l2_fee_per_contract_per_block"] for r in cells)
    assert len(cells) == 5 and abs(total - fee) <= len(cells)
    assert fee_loss_by_cause(led.block_fees, led.fee_cells, led.block_usage, led.builtin_gas).isEmpty()
    # 22 writes and contracts at 1024 gas, 999,991 steps at 0.01 and 0.96 for the builtin.
    steps_gas, writes_gas = Fraction(999_991, 100) + Fraction(96, 100), 22 * 1024
    want = fee * steps_gas / (steps_gas + writes_gas) * Fraction(999_983, 999_991)
    got = next(r for r in cells if r["contract"] == "0xa")["l2_fee_per_contract_per_block"]
    assert abs(int(got) - want) <= 1


def test_payouts_without_a_limit_cover_every_contract(spark):
    led = worked_example(spark)
    rows = attribution.payout_allocations(led.ranking(None), k=None).orderBy("position").collect()
    assert [(r["position"], r["contract"]) for r in rows] == [(1, "0xa"), (2, "0xc"), (3, "0xb")]


def test_spellings_of_one_contract_merge(spark):
    led = ledger(
        spark,
        [("6_0", 100, "0x0a"), ("6_1", 50, "0x00A")],
        [(6, "0x07", 10**18, {"pedersen_builtin": 1})],
        [(1, 6, 0, builders.state_update({"0xa": 1}))],
    )
    rows = led.merged_usage.collect()
    assert [(r["contract"], r["steps_per_contract"], r["diffs_per_contract"]) for r in rows] == [("0xa", 150, 1)]


def test_ties_and_nulls_in_the_ranking(spark):
    fees = spark.createDataFrame(
        [("0xb", Decimal(5), Decimal(5)), ("0xa", Decimal(5), Decimal(5)), ("0xc", None, Decimal(1)), ("0xd", Decimal(20), Decimal(0))],
        "contract string, l1_fee_per_contract decimal(38,0), l2_fee_per_contract decimal(38,0)",
    )
    rows = attribution.rank_contracts(fees, 3).collect()
    assert [r["contract"] for r in rows] == ["0xd", "0xa", "0xb"]
    everyone = attribution.rank_contracts(fees, None).collect()
    assert [r["contract"] for r in everyone] == ["0xd", "0xa", "0xb", "0xc"]
    assert [r["rank"] for r in everyone] == [1, 2, 3, 4]

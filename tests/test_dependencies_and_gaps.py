"""Dependency scores, gaps in call trees and published allocation lists, on
hand-made rows."""

from __future__ import annotations

import random

import numpy as np

from feeshare.operators import audits, calltree, dependencies
from feeshare.plans.ledger import Ledger
import builders

EDGES = "caller string, contract string, calls long"


def solved(rows) -> dict[str, float]:
    """Scores from the linear equations."""
    rows = [r for r in rows if None not in r[:2] and r[0] not in ("0x0", r[1])]
    names = sorted({c for r in rows for c in r[:2]})
    n, at = len(names), {c: i for i, c in enumerate(names)}
    step = np.zeros((n, n))
    for a, c, calls in rows:
        step[at[c], at[a]] += calls
    made = step.sum(axis=0)
    step = np.where(made > 0, step / np.maximum(made, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


def test_scores_solve_the_equations(spark):
    rng = random.Random(1)
    web = {(f"0x{rng.randrange(1, 40):x}", f"0x{rng.randrange(1, 12):x}"): rng.randrange(1, 90) for _ in range(150)}
    ring = [("0x1", "0x2", 3), ("0x2", "0x1", 1), ("0x3", "0x2", 5), ("0x4", "0x3", 2)]
    odd = [(None, "0x1", 5), ("0x0", "0x9", 7), ("0x1", "0x1", 9), ("0x1", None, 2)]
    for rows in ([(a, c, n) for (a, c), n in web.items()], ring, ring + odd):
        got = dependencies.dependency_rank(spark.createDataFrame(rows, EDGES)).collect()
        want = solved(rows)
        assert {r.contract for r in got} == set(want)
        assert all(abs(r.score / want[r.contract] - 1) < 1e-3 for r in got)
    two = next(r for r in got if r.contract == "0x2")
    assert (two.callers, two.incoming_calls) == (2, 8)
    assert dependencies.dependency_rank(spark.createDataFrame(odd, EDGES)).count() == 0


CALLS = [
    ("1_0", 100, "0xa"), ("1_0_0_0", 30, "0xb"),  # 1_0_0 is missing
    ("1_0_1", None, "0xc"), ("1_0_1_0", 20, "0xb"), ("1_0_1_0_0", 5, "0xd"),
    ("1_0_v", 9, "0xa"), ("1_0_v_0_0", 4, "0xb"), ("1_0_f_1", 3, "0xe"),
]


def test_steps_below_a_gap_are_taken_from_the_call_above(spark):
    prepared = calltree.prepared_by_transaction(Ledger.from_frames(spark, builders.traces(spark, CALLS)).scanned_traces)
    rows = {r.trace_id: r for r in calltree.own_steps_across_gaps(prepared).collect()}
    assert {t: r.corrected_steps for t, r in rows.items()} == {
        "1_0": 50, "1_0_0_0": 30, "1_0_1": 0, "1_0_1_0": 15, "1_0_1_0_0": 5, "1_0_v": 5, "1_0_v_0_0": 4, "1_0_f_1": 3,
    }
    plain = {r.trace_id: r.individual_steps for r in calltree.exclusive_steps(prepared).collect()}
    assert {t: r.individual_steps for t, r in rows.items()} == plain


def test_only_gaps_change_fees(spark):
    fees = [(1, "0x1", 10**18, {"pedersen_builtin": 1})]
    for calls, changed in ((CALLS, {"0xa", "0xb", "0xc", "0xd", "0xe"}), ([("1_0", 9, "0xa"), ("1_0_0", 4, "0xb")], set())):
        led = Ledger.from_frames(spark, builders.traces(spark, calls), builders.txs(spark, fees), builders.payloads(spark, []))
        rows = led.gap_corrections(1e-8).collect()
        assert {r.contract for r in rows} == changed
        assert abs(sum(r.correction_eth for r in rows)) < 1e-15


def test_findings_in_a_published_list(spark):
    # A made-up list of allocations.
    lines = [("0x0A", "1.0"), ("0xb", "2.02"), ("0xc", "3"), ("0x0c", "3"), ("0xd", "4"), ("0xe", "much"), (None, "1"), ("?", "1")]
    listed = spark.createDataFrame(lines, "contract string, allocation string")
    expected = spark.createDataFrame([("0xa", 1.0), ("0xb", 2.0), ("0xc", 6.0), ("0xe", 1.0), ("0xf", 5.0), (None, 1.0)], "contract string, allocation_eth double")
    found = {tuple(r) for r in audits.audit_allocations(listed, expected).collect()}
    assert found == {
        ("0xb", "wrong_amount", 2.02, 2.0), ("0xc", "repeated", 6.0, 6.0), ("0xd", "unexpected", 4.0, None),
        ("0xe", "wrong_amount", None, 1.0), ("0xf", "missing", None, 5.0),
    }
    same = expected.selectExpr("contract", "cast(allocation_eth AS string) AS allocation")
    assert audits.audit_allocations(same, expected).isEmpty()

"""Call trees: own steps, parents, roots, ordering and validation."""

from __future__ import annotations

import random

from feeshare.operators import calltree
from feeshare.sources.ledger import scan_traces
import builders


def own_steps(spark, rows):
    prepared = calltree.prepare_traces(scan_traces(builders.traces(spark, rows)))
    return {r["trace_id"]: r["individual_steps"] for r in calltree.exclusive_steps(prepared).collect()}


def test_golden_tree_with_fee_call(spark):
    rows = [("10_7", 100), ("10_7_0", 10), ("10_7_1", 11), ("10_7_2", 12), ("10_7_2_0", 10), ("10_f", 20), ("10_f_0", 5)]
    assert own_steps(spark, rows) == {
        "10_7": 67, "10_7_0": 10, "10_7_1": 11, "10_7_2": 2, "10_7_2_0": 10, "10_f": 15, "10_f_0": 5,
    }


def test_golden_tree_with_validation_and_fee_calls(spark):
    rows = [
        ("10_7", 6662), ("10_7_0", 177), ("10_7_1", 4430), ("10_7_1_0", 4370), ("10_7_1_0_0", 94),
        ("10_7_1_0_1", 866), ("10_7_1_0_2", 590), ("10_7_1_0_2_0", 530), ("10_7_v", 1619),
        ("10_7_f", 590), ("10_7_f_0", 530),
    ]
    assert own_steps(spark, rows) == {
        "10_7": 2055, "10_7_0": 177, "10_7_1": 60, "10_7_1_0": 2820, "10_7_1_0_0": 94,
        "10_7_1_0_1": 866, "10_7_1_0_2": 60, "10_7_1_0_2_0": 530, "10_7_v": 1619,
        "10_7_f": 60, "10_7_f_0": 530,
    }


def test_missing_parent_makes_a_root(spark):
    assert own_steps(spark, [("10_0", 50), ("10_0_0_0", 7)]) == {"10_0": 50, "10_0_0_0": 7}


def test_null_steps_and_exact_parent_match(spark):
    # 10_10 is not a child of 10_1; null steps count as 0 and the result
    # is not clamped.
    assert own_steps(spark, [("10_1", None), ("10_1_0", 9), ("10_10", 4)]) == {"10_1": -9, "10_1_0": 9, "10_10": 4}


def random_forest(seed: int, calls: int = 300):
    rng = random.Random(seed)
    ids = []
    for tx in range(8):
        root = f"5_{tx}"
        ids.append(root)
        frontier = [root]
        for _ in range(calls // 8):
            parent = rng.choice(frontier)
            child = f"{parent}_{sum(1 for i in ids if i.rsplit('_', 1)[0] == parent)}"
            ids.append(child)
            frontier.append(child)
    own = {i: rng.randint(0, 1000) for i in ids}
    inclusive = {i: sum(v for j, v in own.items() if j == i or j.startswith(i + "_")) for i in ids}
    return own, inclusive


def test_random_forests_recover_own_steps(spark):
    for seed in (1, 2):
        own, inclusive = random_forest(seed)
        got = own_steps(spark, list(inclusive.items()))
        assert got == own
        roots = [i for i in inclusive if i.count("_") == 1]
        assert sum(got.values()) == sum(inclusive[r] for r in roots)


def test_parents_roots_and_order(spark):
    rows = [("10_7", 10), ("10_7_0", 1), ("10_7_f", 3), ("10_7_f_0", 1), ("10_7_2_0", 1), ("10_7_10", 1), ("10_7_2", 1)]
    prepared = calltree.prepare_traces(scan_traces(builders.traces(spark, rows)))
    parents = {r["trace_id"]: r["parent_id"] for r in calltree.call_parents(prepared).collect()}
    assert parents == {
        "10_7": None, "10_7_0": "10_7", "10_7_f": None, "10_7_f_0": "10_7_f",
        "10_7_2_0": "10_7_2", "10_7_10": "10_7", "10_7_2": "10_7",
    }
    roots = {r["trace_id"]: (r["root_id"], r["depth"]) for r in calltree.call_tree_roots(prepared).collect()}
    assert roots["10_7_2_0"] == ("10_7", 2)
    assert roots["10_7_f_0"] == ("10_7_f", 1)
    order = {r["trace_id"]: r["position"] for r in calltree.order_call_paths(prepared).collect()}
    ranked = sorted(order, key=order.get)
    assert ranked == ["10_7", "10_7_0", "10_7_10", "10_7_2", "10_7_2_0", "10_7_f", "10_7_f_0"]


def test_conflicting_ids_quarantine_their_transaction(spark):
    rows = [("10_1", 5), ("10_1", 6), ("10_1_0", 2), ("10_2", 3), ("10_2", 3), ("11_", 1)]
    scanned = scan_traces(builders.traces(spark, rows))
    kept = {r["trace_id"] for r in calltree.prepare_traces(scanned).collect()}
    assert kept == {"10_2", "11_"}
    reasons = sorted((r["trace_id"], r["reason"]) for r in calltree.quarantine_traces(scanned).collect())
    assert reasons == [("10_1", "conflicting_id"), ("10_1", "conflicting_id"), ("10_1_0", "same_transaction"), ("11_", "bad_id")]

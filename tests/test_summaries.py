"""Summaries of fees, labels and addresses against plain calculations.

The plain versions start from the ranking and the raw tables, which have tests of
their own.  Hand-made addresses, hashes and updates are made up for the tests."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import builders
from feeshare.plans import jobs
from feeshare.plans.ledger import Ledger
from feeshare.sources import ledger as src
from feeshare.sources import schemas
from feeshare.sources.workspace import work_folder


@pytest.fixture(scope="module")
def ranking(spark, medium):
    """Fee in ETH by contract, largest first; all contracts that have one."""
    ranked = [r for r in jobs.rank_contracts(spark, medium, None).collect() if r.fee_per_contract is not None]
    return {r.contract: r.fee_per_contract for r in sorted(ranked, key=lambda r: r.rank)}


def test_share_of_the_top_contracts(spark, medium, ranking):
    fees = list(ranking.values())
    for r in jobs.fee_share_concentration(spark, medium).collect():
        top = fees[: r.k]
        assert r.contracts == len(top)
        assert (r.top_fee_eth, r.share) == pytest.approx((sum(top), sum(top) / sum(fees)))


def test_fee_quantiles_are_fees_near_their_rank(spark, medium, ranking):
    fees = sorted(ranking.values())
    got = jobs.approx_fee_quantiles(spark, medium).collect()
    assert sorted(r.q for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        ranks = [i for i, fee in enumerate(fees, 1) if fee == pytest.approx(r.fee_eth, rel=1e-12)]
        assert r.contracts == len(fees)
        assert ranks and min(abs(i - r.q * len(fees)) for i in ranks) <= max(0.01 * len(fees), 1)


def test_distinct_contracts_are_close(spark, medium):
    called = defaultdict(list)
    for r in jobs.prepare_traces(spark, medium).select("block_number", "contract").collect():
        called[(r.block_number - 1) // 1000].append(r.contract)
    got = {r.bucket: r for r in jobs.approx_distinct_contracts(spark, medium).collect()}
    assert got.keys() == called.keys()
    for bucket, contracts in called.items():
        distinct = len({c for c in contracts if c is not None})
        assert got[bucket].calls == len(contracts)
        assert abs(got[bucket].distinct_contracts - distinct) <= 0.05 * distinct


def test_rankings_under_other_prices(spark, medium, ranking):
    places = {contract: i for i, contract in enumerate(ranking, 1)}
    tops = defaultdict(dict)
    for r in jobs.gas_weight_sensitivity(spark, medium).collect():
        tops[r.gas_per_step, r.gas_per_diff][r.contract] = (r.rank, r.fee_per_contract)
        assert r.base_rank == places[r.contract]
    assert {c: rank for c, (rank, _) in tops[0.01, 1024].items()} == {c: i for c, i in places.items() if i <= 100}
    # All pairs are priced in one pass; the ledger prices one pair at a time.
    for step, diff in ((0.02, 1024), (0.01, 512)):
        alone = Ledger(spark, medium, gas_per_step=step, gas_per_diff=diff).ranking(100).collect()
        assert {r.contract: r.rank for r in alone} == {c: rank for c, (rank, _) in tops[step, diff].items()}
        assert {r.contract: r.fee_per_contract for r in alone} == pytest.approx({c: fee for c, (_, fee) in tops[step, diff].items()})
    assert tops[0.02, 1024] != tops[0.01, 512]


def outcome(response) -> str:
    if response is None:
        return "not_looked_up"
    if response.status_code != 200:
        return "error"
    try:
        name = json.loads(response.body)["name_tag"]
    except (TypeError, ValueError, KeyError):
        name = None
    return "null_name" if name is None else "named" if re.search(r"[^ \t\n\x0b\f\r]", name) else "blank_name"


def test_outcomes_of_lookups(spark, medium, ranking):
    latest = {}
    for r in sorted(src.read_table(spark, medium, "label_responses").collect(), key=lambda r: r.request_id):
        latest["0x" + (r.address.strip().lower()[2:].lstrip("0") or "0")] = r
    contracts, fees = Counter(), Counter()
    for contract in list(ranking)[:1000]:
        contracts[outcome(latest.get(contract))] += 1
        fees[outcome(latest.get(contract))] += ranking[contract]
    got = {r.outcome: r for r in jobs.label_coverage(spark, medium).collect()}
    assert {k: r.contracts for k, r in got.items()} == contracts and len(contracts) > 2
    assert {k: r.fee_eth for k, r in got.items()} == pytest.approx(dict(fees))


def test_payouts_add_up_by_label(spark, medium):
    names = {r.contract: r.names for r in jobs.attach_labels(spark, medium).collect()}
    contracts, amounts = Counter(), Counter()
    for r in jobs.payout_allocations(spark, medium).collect():
        contracts[names[r.contract]] += 1
        amounts[names[r.contract]] += r.allocation_eth
    got = {r.label: r for r in jobs.payout_by_label(spark, medium).collect()}
    assert {k: r.contracts for k, r in got.items()} == contracts
    assert {k: r.allocation_eth for k, r in got.items()} == pytest.approx(dict(amounts))


def test_spellings_of_one_address(spark):
    folder = work_folder(spark, "test-spellings")
    builders.traces(spark, [("1_0_0", 5, "0x0Ab", "0xcd"), ("1_0_0_0", 2, "0xab", "0x0Ab"), ("1_1_0", 1, "0xef", "nobody")]).write.parquet(f"{folder}/traces.parquet")
    updates = [(1, 1, 0, builders.state_update({"0x00CD": 1, "0xef": 2})), (2, 1, 1, '{"state_diff": {"storage_diffs": [{"address": "0x0ef"')]
    builders.payloads(spark, updates).write.parquet(f"{folder}/state_payloads.parquet")
    got = {tuple(r[:2]) + (tuple(r.variants),) for r in jobs.address_spelling_conflicts(spark, folder).collect()}
    assert got == {("0xab", 2, ("0x0Ab", "0xab")), ("0xcd", 2, ("0x00CD", "0xcd"))}


def test_scan_keeps_nulls_empty_maps_and_repeated_rows(spark):
    rows = [
        ("mainnet", 1, "0x1", "INVOKE", Decimal(7), (5, {"pedersen": 2})),
        ("mainnet", 1, "0x1", "INVOKE", Decimal(7), (5, {"pedersen": 2})),
        ("mainnet", 2, "0x2", "DECLARE", None, None),
        ("mainnet", 3, "0x3", "INVOKE", Decimal(10**37), (None, {})),
        ("mainnet", 4, "0x4", "INVOKE", Decimal(1), (1, None)),
        ("Mainnet", 2, "0x5", "INVOKE", Decimal(1), (1, None)),
    ]
    got = src.scan_transactions(spark.createDataFrame(rows, schemas.TXS), 1, 3).collect()
    want = [(b, h, kind, fee, *(used or (None, None))) for chain, b, h, kind, fee, used in rows[:4]]
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == want


def test_range_audits_count_the_findings_of_each_audit(spark, odd):
    found = {f"coverage_{r.table_name}": r.missing_blocks for r in jobs.audit_block_coverage(spark, odd).collect()}
    repeated = Counter(r.table_name for r in jobs.audit_duplicates(spark, odd).collect())
    found |= {f"duplicates_{name}": repeated[name] for name in ("traces", "txs", "state_payloads")}
    found["step_totals"] = sum(not r.matches for r in jobs.audit_step_totals(spark, odd).collect())
    found["fee_conservation"] = int(not jobs.audit_fee_conservation(spark, odd).first().passed)
    got = jobs.range_audits(spark, odd).collect()
    assert {r.check_name: r.findings for r in got} == found and len(got) == 8
    assert all(r.passed == (r.findings == 0) for r in got) and any(found.values())

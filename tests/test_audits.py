"""Audits pass on clean input and report damaged input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from feeshare.operators import audits
from feeshare.plans import jobs, loads
from feeshare.plans.ledger import Ledger
import builders


def test_coverage_reports_gaps_and_empty_tables(spark):
    blocks = spark.createDataFrame([(b,) for b in (1, 2, 4, 5)], "block_number bigint")
    empty = spark.createDataFrame([], "block_number bigint")
    rows = {r["table_name"]: r for r in audits.audit_block_coverage({"a": blocks, "b": empty}, 1, 5).collect()}
    assert (rows["a"]["missing_blocks"], rows["a"]["passed"]) == (1, False)
    assert (rows["b"]["min_block"], rows["b"]["passed"]) == (None, False)
    full = spark.range(1, 6).select(F.col("id").alias("block_number"))
    assert audits.audit_block_coverage({"c": full}, 1, 5).first()["passed"]


def test_duplicates_found_in_repeated_rows(spark, odd):
    found = jobs.audit_duplicates(spark, odd)
    by_table = {r["table_name"]: r["n"] for r in found.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by_table.get("traces", 0) > 0
    assert found.where("occurrences < 2").count() == 0
    # Identical copies and conflicting rows are told apart.
    assert {r["identical"] for r in found.where("table_name = 'traces'").collect()} == {True, False}


def test_step_totals_flag_disagreement(spark):
    traces = builders.traces(spark, [("7_0", 100), ("7_0_0", 40), ("7_0_v", 5), ("8_0", 10)])
    led = Ledger.from_frames(spark, traces=traces)
    expected = spark.createDataFrame([(7, 100), (8, 11), (9, 3)], "block_number bigint, steps bigint")
    rows = {r["block_number"]: (r["actual"], r["matches"]) for r in audits.audit_step_totals(led.exclusive, expected).collect()}
    assert rows == {7: (100, True), 8: (10, False), 9: (None, False)}


def test_fee_loss_names_the_cause(spark):
    led = Ledger.from_frames(
        spark,
        traces=builders.traces(spark, [("1_0", 10, "0xa"), ("2_0", 10, "0xa")]),
        txs=builders.txs(spark, [(1, "0x1", 10**18, {"pedersen_builtin": 1}), (2, "0x2", 10**18, {"output_builtin": 1}), (3, "0x3", 10**18, None)]),
        payloads=builders.payloads(spark, [(1, 1, 0, builders.state_update({})), (2, 2, 0, builders.state_update({}))]),
    )
    causes = {r["block_number"]: r["cause"] for r in audits.fee_loss_by_cause(led.block_fees, led.fee_cells, led.block_usage, led.builtin_gas).collect()}
    assert causes == {2: "null_builtin_gas", 3: "no_usage"}
    row = audits.audit_fee_conservation(led.fees_per_contract, led.block_fees).first()
    assert row["collected"] == Decimal(3 * 10**18)
    assert not row["passed"]


def test_results_do_not_depend_on_partitioning(spark, medium):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in Ledger(spark, medium).ranking(None).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

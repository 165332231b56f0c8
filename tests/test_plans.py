"""Plan shape: filters reach the scans, columns are pruned, and no Python
runs inside the queries."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path
from urllib.parse import urlparse

from feeshare.plans import jobs
from feeshare.plans.ledger import Ledger
from feeshare.sources.workspace import checkpoint_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_range_and_chain_reach_the_trace_scan(spark, medium):
    text = plan(Ledger(spark, medium, 10, 20, materialize=False).exclusive)
    assert "EqualTo(chain_id,mainnet)" in text
    assert "GreaterThanOrEqual(block_number,10)" in text
    assert "LessThanOrEqual(block_number,20)" in text


def test_state_payload_scan_is_pruned(spark, medium):
    text = plan(Ledger(spark, medium, 10, 20, materialize=False).storage_counts)
    assert "GreaterThanOrEqual(block_number,10)" in text


def test_no_python_evaluation(spark, medium):
    for name in ("fees_per_contract", "rank_contracts", "attach_labels", "call_tree_roots", "storage_keys_per_contract"):
        text = plan(getattr(jobs, name)(spark, medium))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_scans_read_only_used_columns(spark, medium):
    text = plan(jobs.builtin_gas_per_block(spark, medium))
    assert "ReadSchema: struct<chain_id:string,block_number:bigint,tx_hash:string,execution_resources:struct<builtin_instance_counter" in text


def test_own_steps_shuffle_the_calls_once(spark, medium):
    text = plan(Ledger(spark, medium, materialize=False).exclusive).split("\n\n")[0]
    assert text.count("Exchange") == 1
    assert text.count("Scan parquet") == 1


def test_fees_take_few_shuffles_after_the_counts(spark, medium):
    text = plan(Ledger(spark, medium).keep("exclusive", "storage_counts").fee_cells)
    # Usage by contract, block totals, one row per transaction, charges by block.
    assert text.count("hashpartitioning(") <= 5
    assert text.split("\n\n")[0].count("Scan parquet") == 3


def test_tables_read_once_are_not_written(spark, medium):
    spark.sparkContext.setCheckpointDir(f"{checkpoint_dir(spark).rstrip('/')}/unused")
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    before = sorted(folder.iterdir())
    for name in (
        "exclusive_steps", "negative_exclusive_steps", "function_step_usage", "caller_contract_edges",
        "transaction_call_summary", "contract_activity_summary", "audit_step_totals", "storage_update_counts",
    ):
        getattr(jobs, name)(spark, medium)
        assert sorted(folder.iterdir()) == before, name


def test_tree_lookups_stay_inside_the_transaction_shuffle(spark, medium):
    for name in ("call_parents", "orphan_calls", "call_tree_roots", "quarantine_traces"):
        text = plan(getattr(jobs, name)(spark, medium)).split("\n\n")[0]
        assert text.count("Exchange") == 1, name


def test_corrections_read_every_table_once(spark, medium):
    for name in ("call_gap_corrections", "payout_corrections"):
        assert plan(getattr(jobs, name)(spark, medium)).split("\n\n")[0].count("Scan parquet") == 3, name

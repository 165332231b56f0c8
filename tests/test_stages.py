"""Stage tables: loads replace exactly their blocks and can be repeated."""

from __future__ import annotations

import uuid

from feeshare.plans import jobs, loads
from feeshare.plans.ledger import Ledger
from compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_replace_table_keeps_only_new_rows(spark, medium):
    got = jobs.replace_table(spark, medium, 10, 20)
    want = Ledger(spark, medium, 10, 20).block_fees
    assert got.schema == want.schema
    assert_same_rows(rows(got), rows(want))


def test_merge_fee_cells_equals_union_of_ranges(spark, medium):
    got = jobs.merge_fee_cells(spark, medium, ((1, 80), (40, 140), (1, 20)))
    want = Ledger(spark, medium, 1, 140).fee_cells
    assert_same_rows(rows(got), rows(want))


def test_storage_load_and_reload(spark, medium):
    full = Ledger(spark, medium).storage_counts
    got = jobs.reload_failed_blocks(spark, medium, 1, 140, cutoff="2023-12-01 00:00:00")
    assert_same_rows(rows(got), rows(full))
    loaded = jobs.storage_diffs_load(spark, medium, 1, 140)
    assert_same_rows(rows(loaded), rows(full))


def test_fee_report_tables_from_stages(spark, medium):
    got = jobs.fee_report_tables(spark, medium, 1, 140)
    want = Ledger(spark, medium, 1, 140).fees_per_contract
    assert_same_rows(rows(got), rows(want))

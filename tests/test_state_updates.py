"""Stored state updates: validity, the chosen fetch and failed blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from feeshare.operators import audits, metering
from feeshare.operators.labels import name_tag
from feeshare.plans import jobs
from feeshare.sources.state_updates import fetch_outcomes, parse_state_updates
import builders


def test_failures_and_latest_valid_fetch(spark):
    # Made-up fetches for the test, including a cut-off document and an
    # error answer.
    p = builders.payloads(
        spark,
        [
            (1, 1, 0, None),  # failed fetch
            (2, 2, 0, '{"state_diff": {"storage_diffs": [{"address": "0x1"'),  # cut off
            (3, 3, 0, builders.state_update({})),  # valid, nonce-only
            (4, 4, 0, builders.state_update({"0x0A": 1})),
            (5, 4, 5, builders.state_update({"0x00a": 3, "0xb": 0})),  # later: wins
            (6, 4, 9, '{"error": "rate limited"}'),  # later but invalid
            (7, 5, 0, builders.state_update({"0xc": 2})),
            (8, 5, 0, builders.state_update({"0xc": 4})),  # same time, larger id
        ],
    )
    valid = {r["fetch_id"]: r["valid"] for r in parse_state_updates(p).collect()}
    assert valid == {1: False, 2: False, 3: True, 4: True, 5: True, 6: False, 7: True, 8: True}
    counts = sorted(tuple(r) for r in metering.storage_update_counts(p).collect())
    assert counts == [(4, "0xa", 3), (5, "0xc", 4)]
    failed = sorted(tuple(r) for r in audits.failed_blocks(spark, fetch_outcomes(p), 1, 7, 5).collect())
    assert failed == [(1, 1, 5, "fetch_failed"), (2, 1, 5, "malformed"), (6, 6, 7, "never_fetched"), (7, 6, 7, "never_fetched")]


def test_only_well_formed_documents_are_valid(spark):
    # Made-up documents for the test, some deliberately malformed.
    document = '{"state_diff": {"storage_diffs": [{"address": %s, "storage_entries": %s}]}}'
    p = builders.payloads(
        spark,
        [
            (1, 1, 0, document % ("7", "[]")),  # the address is a number
            (2, 2, 0, document % ('"0x1"', '["a", 2, null]')),  # entries may hold anything
            (3, 3, 0, document % ('"0x1"', "[]") + " more"),
            (4, 4, 0, document % ('"0x1"', "{}")),
            (5, 5, 0, (document % ('"0x1"', "[]"))[:-1]),  # cut off after its diffs
            (6, 6, 0, document % ('"0x1"', "[]") + ", {}"),
        ],
    )
    assert {r["fetch_id"] for r in parse_state_updates(p).where("valid").collect()} == {2}
    assert [tuple(r) for r in metering.storage_update_counts(p).collect()] == [(2, "0x1", 3)]


def test_names_need_a_whole_object(spark):
    # Made-up answers for the test.
    bodies = ['{"name_tag": "Full"}', '{"name_tag": "Full"} zz', '["Full"]', '{"name_tag": null}', None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in rows.select(name_tag(rows.body)).collect()] == ["Full", None, None, None, None]


def test_replaced_table_holds_every_block(spark, small):
    assert jobs.replace_table(spark, small).count() == jobs.block_fees(spark, small).count()

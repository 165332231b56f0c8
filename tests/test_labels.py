"""Names from stored lookups, the name-list CSV and the report file."""

from __future__ import annotations

import json
import math
from datetime import datetime

from feeshare.operators import labels
from feeshare.plans import loads
from feeshare.sources.lookup_csv import read_lookup_csv, write_lookup_csv
from feeshare.sources.report_csv import export_report_csv, read_report_csv
from feeshare.sources.workspace import work_folder


def ranking(spark, contracts):
    return spark.createDataFrame(
        [(i + 1, c, 0.1, 0.2, 0.3) for i, c in enumerate(contracts)],
        "rank bigint, contract string, l1_fee_per_contract_eth double, l2_fee_per_contract_eth double, fee_per_contract double",
    )


def responses(spark, rows):
    out = [(i, a, s, b, datetime(2023, 12, 1, 0, i)) for i, (a, s, b) in enumerate(rows, start=1)]
    return spark.createDataFrame(out, "request_id bigint, address string, status_code int, body string, fetched_at timestamp")


def pad(a):
    return "0x" + a[2:].rjust(64, "0")


def test_names_from_latest_response(spark):
    r = ranking(spark, ["0xa", "0xb", "0xc", "0xd", "0xe"])
    # Made-up lookup answers for the test.
    resp = responses(
        spark,
        [
            (pad("0xa"), 429, "Too Many Requests"),
            (pad("0xa"), 200, json.dumps({"name_tag": "  Ørbit: Pool "})),
            (pad("0xb"), 200, json.dumps({"name_tag": "Old"})),
            (pad("0xb"), 500, "<html>error</html>"),
            (pad("0xc"), 200, '{"name_tag": null}'),
            (pad("0xd"), 200, '{"name_tag": "trunc'),
        ],
    )
    names = {x["contract"]: x["names"] for x in labels.parse_label_responses(labels.label_candidates(r, 10), resp).collect()}
    assert names == {"0xa": "  Ørbit: Pool ", "0xb": "ERROR", "0xc": None, "0xd": None, "0xe": None}


def test_attach_first_label_zero_for_unmatched(spark):
    r = ranking(spark, ["0xa", "0xb", "0xc"])
    lab = spark.createDataFrame([(2, "0xa", "Second"), (1, "0x0A", "First"), (3, "0xc", None)], "position bigint, contract string, names string")
    got = {x["contract"]: x["names"] for x in labels.attach_labels(r, lab).collect()}
    assert got == {"0xa": "First", "0xb": "0", "0xc": None}


def test_name_list_csv_round_trip(spark):
    # Made-up names with characters that need quoting.
    rows = [(1, "0xa", 'Comma, "Quote"'), (2, "0xb", "line\nbreak"), (3, "0xc", " spaced "), (4, "0xd", None), (5, "0xe", ""), (6, "0xf", "Ünï")]
    df = spark.createDataFrame(rows, "position bigint, contract string, names string")
    path = f"{work_folder(spark, 'test-csv')}/names.csv"
    write_lookup_csv(df, path)
    back = {r["contract"]: (r["position"], r["names"]) for r in read_lookup_csv(spark, path).collect()}
    assert back["0xa"] == ("1", 'Comma, "Quote"')
    assert back["0xb"] == ("2", "line\nbreak")
    assert back["0xc"] == ("3", " spaced ")
    assert back["0xd"] == ("4", None)
    assert back["0xe"] == ("5", "")
    assert back["0xf"] == ("6", "Ünï")


def test_report_file_fixed_point(spark):
    report = spark.createDataFrame(
        [(1, "0xa", 1e-9, 0.5, 0.500000001, "A"), (2, "0xb", None, 2.0, None, "0")],
        "rank bigint, contract string, l1_fee_per_contract_eth double, l2_fee_per_contract_eth double, fee_per_contract double, names string",
    )
    folder = work_folder(spark, "test-report")
    path = export_report_csv(report, folder, 7)
    assert path.endswith("fee_amounts_v7.csv")
    back = read_report_csv(spark, path).collect()
    assert [r["rank"] for r in back] == ["1", "2"]
    assert back[0]["l1_fee_per_contract_eth"] == "0.00000000100000000000"
    assert back[1]["l1_fee_per_contract_eth"] is None
    assert math.isclose(float(back[0]["fee_per_contract"]), 0.500000001, rel_tol=1e-12)


def test_refresh_takes_the_later_request(spark):
    r = ranking(spark, ["0xa", "0xb"])
    old = responses(spark, [(pad("0xa"), 200, '{"name_tag": "A1"}'), (pad("0xb"), 200, '{"name_tag": "B1"}')])
    folder = work_folder(spark, "test-refresh")
    loads.label_lookup(r, old, f"{folder}/v1", 10)
    newer = responses(spark, [(pad("0xa"), 500, "down")]).selectExpr("request_id + 10 AS request_id", "address", "status_code", "body", "fetched_at")
    merged = {x["contract"]: x["names"] for x in loads.refresh_labels(r, f"{folder}/v1", newer, f"{folder}/v2", 10).collect()}
    assert merged == {"0xa": "ERROR", "0xb": "B1"}

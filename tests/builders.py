"""Small hand-made ledger frames with the raw table schemas.

Every address, hash and document built here is made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

from feeshare.sources import schemas

T0 = datetime(2023, 12, 1)


def traces(spark, rows, chain="mainnet"):
    """``rows``: (trace_id, steps[, contract[, caller]]); the block is the
    id's first segment."""
    out = []
    for r in rows:
        trace_id, steps = r[0], r[1]
        contract = r[2] if len(r) > 2 else "0x0abc"
        caller = r[3] if len(r) > 3 else "0x0"
        block = int(trace_id.split("_")[0])
        tx = "0x" + "_".join(trace_id.split("_")[:2]).replace("_", "f").rjust(64, "0")
        res = None if steps is None else (steps,)
        out.append((chain, block, trace_id, tx, "CALL", caller, contract, "transfer", res))
    return spark.createDataFrame(out, schemas.TRACES)


def txs(spark, rows, chain="mainnet"):
    """``rows``: (block, tx_hash, fee in wei or None, builtins dict or None)."""
    out = []
    for block, tx_hash, fee, builtins in rows:
        fee = None if fee is None else Decimal(fee)
        res = (None, builtins)
        out.append((chain, block, tx_hash, "INVOKE", fee, res))
    return spark.createDataFrame(out, schemas.TXS)


def state_update(diffs: dict[str, int]) -> str:
    """A state-update document with ``n`` storage entries per address."""
    return json.dumps(
        {
            "block_hash": "0x1",
            "state_diff": {
                "storage_diffs": [
                    {"address": a, "storage_entries": [{"key": hex(i + 1), "value": "0x1"} for i in range(n)]}
                    for a, n in diffs.items()
                ],
                "nonces": [],
            },
        }
    )


def payloads(spark, rows):
    """``rows``: (fetch_id, block, minutes after T0, payload text or None)."""
    out = [(f, b, T0 + timedelta(minutes=m), p) for f, b, m, p in rows]
    return spark.createDataFrame(out, schemas.STATE_PAYLOADS)

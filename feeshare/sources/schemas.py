"""Declared schemas of the input tables and of the stage tables.

Inputs are always read with these schemas, so a file with a drifting or
missing column fails at the scan instead of deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRACES = T.StructType(
    [
        T.StructField("chain_id", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("trace_type", T.StringType()),
        T.StructField("caller", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("function", T.StringType()),
        T.StructField(
            "execution_resources", T.StructType([T.StructField("n_steps", T.LongType())])
        ),
    ]
)

TXS = T.StructType(
    [
        T.StructField("chain_id", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("tx_type", T.StringType()),
        T.StructField("actual_fee", T.DecimalType(38, 0)),
        T.StructField(
            "execution_resources",
            T.StructType(
                [
                    T.StructField("n_steps", T.LongType()),
                    T.StructField(
                        "builtin_instance_counter", T.MapType(T.StringType(), T.LongType())
                    ),
                ]
            ),
        ),
    ]
)

STATE_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

EXPLORER_STEPS = T.StructType(
    [T.StructField("block_number", T.LongType()), T.StructField("steps", T.LongType())]
)

BLOCKS = T.StructType(
    [T.StructField("block_number", T.LongType()), T.StructField("block_time", T.TimestampType())]
)

LABEL_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

INPUTS = {
    "traces": TRACES,
    "txs": TXS,
    "state_payloads": STATE_PAYLOADS,
    "explorer_steps": EXPLORER_STEPS,
    "blocks": BLOCKS,
    "label_responses": LABEL_RESPONSES,
}

# Stage table of exclusive steps, one row per call.
STEP_STAGE = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("trace_type", T.StringType()),
        T.StructField("caller", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("function", T.StringType()),
        T.StructField("steps", T.LongType()),
        T.StructField("individual_steps", T.LongType()),
    ]
)

# Stage table of storage writes, one row per block and contract.
STORAGE_STAGE = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("contract", T.StringType()),
        T.StructField("updates_per_block", T.LongType()),
    ]
)

# Blocks of a load that produced no rows, with the reason.
FAILED_BLOCKS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("batch_start", T.LongType()),
        T.StructField("batch_end", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

FEE_CELLS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("contract", T.StringType()),
        T.StructField("l1_fee_per_contract_per_block", T.DecimalType(38, 0)),
        T.StructField("l2_fee_per_contract_per_block", T.DecimalType(38, 0)),
    ]
)

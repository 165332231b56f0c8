"""Scans of the raw ledger tables.

Each table is one Parquet dataset in a folder; scans apply the chain and the
inclusive block range right at the reader so that Parquet row groups outside
the range are skipped and only the used columns are decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeshare.sources import schemas

MAINNET = "mainnet"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(folder, name))


def in_range(df: DataFrame, start: int | None, end: int | None, column: str = "block_number") -> DataFrame:
    """Keep rows with ``start <= column <= end``; a missing bound is open."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df


def scan_traces(traces: DataFrame, start: int | None = None, end: int | None = None, chain: str = MAINNET) -> DataFrame:
    """Calls of one chain in an inclusive block range, with steps unnested.

    Repeated rows stay repeated; ``steps`` is null when the resources struct
    or its field is null.
    """
    df = in_range(traces.where(F.col("chain_id") == F.lit(chain)), start, end)
    return df.select(
        "block_number",
        "trace_id",
        "tx_hash",
        "trace_type",
        "caller",
        "contract",
        "function",
        F.col("execution_resources.n_steps").alias("steps"),
    )


def scan_transactions(txs: DataFrame, start: int | None = None, end: int | None = None, chain: str = MAINNET) -> DataFrame:
    """Transactions of one chain in an inclusive block range, with the fee,
    the reported steps and the builtin counters exposed."""
    df = in_range(txs.where(F.col("chain_id") == F.lit(chain)), start, end)
    return df.select(
        "block_number",
        "tx_hash",
        "tx_type",
        "actual_fee",
        F.col("execution_resources.n_steps").alias("n_steps"),
        F.col("execution_resources.builtin_instance_counter").alias("builtins"),
    )


def distinct_transactions(scanned: DataFrame) -> DataFrame:
    """One row per transaction.

    Rows that share a hash are copies of one transaction, and a transaction
    lives in one block, so keying on (block, hash) loses nothing and lets the
    per-block aggregates downstream start from partial sums.
    """
    return scanned.dropDuplicates(["block_number", "tx_hash"])


def block_span(df: DataFrame, column: str = "block_number") -> tuple[int | None, int | None]:
    """Smallest and largest block of a table: one aggregate row."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]

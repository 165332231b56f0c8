"""Persisted stages of the fee report.

A ``Workspace`` is one folder holding the stage tables, the derived tables,
the name lists and the report files of a deployment.  The jobs here load
block ranges into the stage tables, rebuild the derived tables from them and
write the report.  Every load replaces exactly the blocks it covers (see
``feeshare.sources.stage``), so ranges can be loaded in any order, again, or
after an interrupted run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feeshare.functions.gas import GAS_PER_DIFF, GAS_PER_STEP
from feeshare.operators import attribution, audits, calltree, labels, metering
from feeshare.sources import ledger as src
from feeshare.sources import schemas, stage
from feeshare.sources.lookup_csv import read_lookup_csv, write_lookup_csv
from feeshare.sources.report_csv import export_report_csv
from feeshare.sources.state_updates import block_state_updates, fetch_outcomes
from feeshare.sources.workspace import materialize

log = logging.getLogger(__name__)

QUARANTINE = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("steps", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The state update chosen for each loaded block.
STATE_UPDATES = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "diffs",
            T.ArrayType(
                T.StructType([T.StructField("address", T.StringType()), T.StructField("entries", T.LongType())])
            ),
        ),
    ]
)

# Derived tables of the report, in build order.
DERIVED_TABLES = (
    "block_fee",
    "builtin_gas_per_block",
    "diffs_per_contract_per_block",
    "steps_per_contract_per_block",
    "join_steps_and_diffs",
    "final",
    "final_proportions",
    "final_fee_amounts_divided",
)


@dataclass(frozen=True)
class Workspace:
    """Folder layout of one deployment."""

    root: str

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def steps(self) -> str:
        return self._at("stage/steps")

    @property
    def quarantine(self) -> str:
        return self._at("stage/quarantine")

    @property
    def failed_step_blocks(self) -> str:
        return self._at("stage/failed_step_blocks")

    @property
    def storage(self) -> str:
        return self._at("stage/storage")

    @property
    def state_updates(self) -> str:
        return self._at("stage/state_updates")

    @property
    def failed_storage_blocks(self) -> str:
        return self._at("stage/failed_storage_blocks")

    @property
    def fee_cells(self) -> str:
        return self._at("stage/fee_cells")

    def table(self, name: str) -> str:
        return self._at(f"tables/{name}")

    def name_list(self, version) -> str:
        return self._at(f"names/names_v{version}.csv")

    @property
    def payments(self) -> str:
        return self._at("payments")

    @property
    def reports(self) -> str:
        return self._at("reports")


def _batch_bounds(start: int, batch: int):
    first = F.lit(start) + F.lit(batch) * F.floor((F.col("block_number") - F.lit(start)) / F.lit(batch))
    return first.cast("bigint")


# Calls ----------------------------------------------------------------------

def exclusive_steps_load(
    spark: SparkSession, traces: DataFrame, ws: Workspace, start: int, end: int, batch: int = 100
) -> DataFrame:
    """Load mainnet calls of ``[start, end]`` into the step stage.

    Calls are validated as ``prepare_traces`` does; refused rows go to the
    quarantine table and their blocks to the failed-block table (with their
    ``batch``-block range).  Returns the stage's rows of the range.
    """
    scanned = src.scan_traces(traces, start, end)
    rows = calltree.exclusive_steps(calltree.prepared_by_transaction(scanned)).select(*schemas.STEP_STAGE.fieldNames())
    stage.replace_blocks(spark, rows, ws.steps, schemas.STEP_STAGE, start, end)
    loaded = src.in_range(stage.read_stage(spark, ws.steps, schemas.STEP_STAGE), start, end)
    left_out = materialize(calltree.transactions_left_out(scanned, loaded), "left-out")
    doubtful = calltree.doubtful_calls(scanned, left_out)
    stage.replace_blocks(spark, calltree.quarantine_traces(doubtful), ws.quarantine, QUARANTINE, start, end)
    refused = src.in_range(stage.read_stage(spark, ws.quarantine, QUARANTINE), start, end)
    batch_start = _batch_bounds(start, batch)
    failed = refused.select("block_number").distinct().select(
        "block_number",
        batch_start.alias("batch_start"),
        F.least(batch_start + F.lit(batch - 1), F.lit(end)).cast("bigint").alias("batch_end"),
        F.lit("refused_calls").alias("reason"),
    )
    stage.replace_blocks(spark, failed, ws.failed_step_blocks, schemas.FAILED_BLOCKS, start, end)
    return loaded


# State updates --------------------------------------------------------------

def storage_diffs_load(
    spark: SparkSession, payloads: DataFrame, ws: Workspace, start: int, end: int, batch: int = 100
) -> DataFrame:
    """Load the stored state updates of ``[start, end]`` into the storage
    stage.

    Each block's latest valid fetch is kept in the state-update table, its
    write counts in the storage stage, and blocks without a valid fetch in
    the failed-block table.  Returns the storage stage's rows of the range.
    """
    in_range = src.in_range(payloads, start, end)
    chosen = block_state_updates(in_range).select(*STATE_UPDATES.fieldNames())
    stage.replace_blocks(spark, chosen, ws.state_updates, STATE_UPDATES, start, end)
    updates = src.in_range(stage.read_stage(spark, ws.state_updates, STATE_UPDATES), start, end)
    stage.replace_blocks(spark, metering.count_storage_writes(updates), ws.storage, schemas.STORAGE_STAGE, start, end)
    # A block has a valid fetch exactly when an update of it was stored, so nothing is parsed again.
    fetched = in_range.select("block_number", F.col("payload").isNotNull().alias("fetched"))
    loaded = updates.select("block_number", F.lit(True).alias("valid"))
    outcomes = fetched.join(loaded, "block_number", "left").withColumn("valid", F.coalesce("valid", F.lit(False)))
    failed = audits.failed_blocks(spark, outcomes, start, end, batch)
    stage.replace_blocks(spark, failed, ws.failed_storage_blocks, schemas.FAILED_BLOCKS, start, end)
    return src.in_range(stage.read_stage(spark, ws.storage, schemas.STORAGE_STAGE), start, end)


def reload_failed_blocks(
    spark: SparkSession, payloads: DataFrame, ws: Workspace, start: int, end: int, batch: int = 100
) -> DataFrame:
    """Reload the blocks of ``[start, end]`` that failed, or whose stored
    update has since been superseded by a later fetch.

    Only fetches newer than a block's stored update (all fetches of a block
    without one) are parsed.  The new updates replace their blocks in the
    state-update table and the storage stage; the failed-block table is
    recomputed for the blocks that had failed.  Returns the storage stage's
    rows of the range.
    """
    failed = src.in_range(stage.read_stage(spark, ws.failed_storage_blocks, schemas.FAILED_BLOCKS), start, end)
    stored = src.in_range(stage.read_stage(spark, ws.state_updates, STATE_UPDATES), start, end).select(
        "block_number", F.struct("fetched_at", "fetch_id").alias("_stored")
    )
    newer = (
        src.in_range(payloads, start, end)
        .join(stored, "block_number", "left")
        .where(F.col("_stored").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("_stored")))
        .drop("_stored")
    )
    chosen = block_state_updates(newer).select(*STATE_UPDATES.fieldNames())
    stage.replace_blocks(spark, chosen, ws.state_updates, STATE_UPDATES, blocks=chosen)
    updates = stage.read_stage(spark, ws.state_updates, STATE_UPDATES).join(
        chosen.select("block_number"), "block_number", "left_semi"
    )
    stage.replace_blocks(spark, metering.count_storage_writes(updates), ws.storage, schemas.STORAGE_STAGE, blocks=chosen)
    failed_blocks = failed.select("block_number")
    retried = src.in_range(payloads, start, end).join(failed_blocks, "block_number", "left_semi")
    still_failed = audits.failed_blocks(spark, fetch_outcomes(retried), start, end, batch).join(
        failed_blocks, "block_number", "left_semi"
    )
    stage.replace_blocks(spark, still_failed, ws.failed_storage_blocks, schemas.FAILED_BLOCKS, blocks=failed_blocks)
    return src.in_range(stage.read_stage(spark, ws.storage, schemas.STORAGE_STAGE), start, end)


# Derived tables -------------------------------------------------------------

def fee_report_tables(
    spark: SparkSession,
    txs: DataFrame,
    ws: Workspace,
    start: int,
    end: int,
    gas_per_step=GAS_PER_STEP,
    gas_per_diff=GAS_PER_DIFF,
) -> DataFrame:
    """Rebuild the eight derived tables of ``[start, end]`` from the two stage
    tables and the transactions, each replacing its previous version, and
    return fees per contract.

    Charges per block and usage with its block's totals are written once, and
    the tables that share their columns are taken from them.  So each step starts
    from materialized input and a lost executor never recomputes the chain from
    the raw tables.
    """
    steps = src.in_range(stage.read_stage(spark, ws.steps, schemas.STEP_STAGE), start, end)
    counts = src.in_range(stage.read_stage(spark, ws.storage, schemas.STORAGE_STAGE), start, end)
    transactions = src.distinct_transactions(src.scan_transactions(txs, start, end))

    def keep(name: str, df: DataFrame) -> DataFrame:
        return stage.replace_table(df, ws.table(name))

    charges = materialize(metering.block_charges(transactions), "block-charges")
    keep("block_fee", charges.select("block_number", "block_fee"))
    keep("builtin_gas_per_block", charges.where("has_builtins").select("block_number", "builtin_gas"))
    diffs = keep("diffs_per_contract_per_block", metering.diffs_per_contract_block(counts))
    step_totals = keep("steps_per_contract_per_block", metering.steps_per_contract_block(steps))
    merged = attribution.merge_usage(step_totals, diffs, summed=True)
    usage = materialize(attribution.block_usage(merged, charges, "left"), "charged-usage")
    keep("join_steps_and_diffs", usage.select(*merged.columns))
    # The mark is null in blocks without transactions.
    keep("final", usage.where("has_builtins IS NOT NULL").drop("builtin_gas", "has_builtins"))
    priced = usage.where("has_builtins").drop("has_builtins")
    shares = attribution.contract_shares(attribution.resource_shares(priced, gas_per_step, gas_per_diff))
    proportions = keep("final_proportions", shares)
    cells = attribution.fees_per_contract_block(proportions, gas_per_step, gas_per_diff)
    return keep("final_fee_amounts_divided", attribution.fees_per_contract(cells))


def merge_fee_cells(spark: SparkSession, cells: DataFrame, ws: Workspace, start: int, end: int) -> DataFrame:
    """Replace the blocks of ``[start, end]`` in the persisted fee-cell table
    with ``cells`` (fees per block and contract computed for that range);
    other blocks are kept.  Returns the whole table."""
    rows = cells.select(*schemas.FEE_CELLS.fieldNames())
    stage.replace_blocks(spark, rows, ws.fee_cells, schemas.FEE_CELLS, start, end)
    return stage.read_stage(spark, ws.fee_cells, schemas.FEE_CELLS)


# Labels ---------------------------------------------------------------------

def label_lookup(ranking: DataFrame, responses: DataFrame, path: str, n: int = 1000) -> DataFrame:
    """Resolve the top ``n`` of ``ranking`` from stored responses and write
    the headed name list at ``path`` (a new folder).  Returns the list as
    written."""
    rows = labels.name_list(labels.label_candidates(ranking, n), responses)
    write_lookup_csv(rows, path)
    return read_name_list(ranking.sparkSession, path)


def read_name_list(spark: SparkSession, path: str) -> DataFrame:
    """A written name list with typed ``position`` and ``request_id``."""
    text = read_lookup_csv(spark, path, ("position", "contract", "names", "request_id"))
    return text.select(
        F.col("position").cast("bigint").alias("position"),
        "contract",
        "names",
        F.col("request_id").cast("bigint").alias("request_id"),
    )


def refresh_labels(
    ranking: DataFrame, existing_path: str, newer: DataFrame, path: str, n: int = 1000
) -> DataFrame:
    """Merge responses newer than the list at ``existing_path`` into it and
    write the result at ``path`` (a new folder)."""
    spark = ranking.sparkSession
    existing = read_lookup_csv(spark, existing_path, ("position", "contract", "names", "request_id"))
    merged = labels.refresh_name_list(labels.label_candidates(ranking, n), existing, newer)
    write_lookup_csv(merged, path)
    return read_name_list(spark, path)


# The report -----------------------------------------------------------------

@dataclass
class ReportRun:
    """What one report run produced."""

    report: DataFrame
    report_file: str
    conservation: DataFrame
    failed_blocks: DataFrame
    duplicates: DataFrame


def fee_report(
    spark: SparkSession,
    traces: DataFrame,
    txs: DataFrame,
    payloads: DataFrame,
    responses: DataFrame,
    ws: Workspace,
    start: int,
    end: int,
    version,
    k: int = 10_000,
    n: int = 1000,
    tolerance: int = 10**8,
) -> ReportRun:
    """Raw tables to the labelled ranking of ``[start, end]``.

    Loads both stages, rebuilds the derived tables, ranks the top ``k``,
    names the top ``n`` from stored responses, writes
    ``fee_amounts_v{version}.csv`` and audits fee conservation.  A failed
    audit is logged and returned with the report; it does not stop it.
    """
    exclusive_steps_load(spark, traces, ws, start, end)
    storage_diffs_load(spark, payloads, ws, start, end)
    fees = fee_report_tables(spark, txs, ws, start, end)
    ranking = stage.replace_table(attribution.rank_contracts(fees, k), ws.table(f"ranking_v{version}"))
    names = label_lookup(ranking, responses, ws.name_list(version), n)
    report = labels.attach_labels(ranking, names)
    report_file = export_report_csv(report, ws.reports, version)
    conservation = stage.replace_table(
        audits.audit_fee_conservation(fees, stage.read_table(spark, ws.table("block_fee")), tolerance),
        ws.table(f"fee_conservation_v{version}"),
    )
    audit = conservation.first()
    if not audit["passed"]:
        log.warning(
            "fee conservation failed for blocks %s-%s: attributed %s, collected %s",
            start, end, audit["attributed"], audit["collected"],
        )
    failed = src.in_range(stage.read_stage(spark, ws.failed_storage_blocks, schemas.FAILED_BLOCKS), start, end)
    failed = failed.unionByName(
        src.in_range(stage.read_stage(spark, ws.failed_step_blocks, schemas.FAILED_BLOCKS), start, end)
    )
    return ReportRun(report, report_file, conservation, failed, finished_duplicates(spark, ws))


def _finished(spark: SparkSession, ws: Workspace) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The finished tables as stored, each with the columns that must not repeat."""
    final = stage.read_table(spark, ws.table("final"))
    return {
        "steps": (stage.read_stage(spark, ws.steps, schemas.STEP_STAGE), ("trace_id",)),
        "storage": (stage.read_stage(spark, ws.storage, schemas.STORAGE_STAGE), tuple(schemas.STORAGE_STAGE.fieldNames())),
        "final": (final, tuple(final.columns)),
    }


def audit_finished(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Check the finished tables for rows that would count usage twice.

    One row per table.  The repeated values of a table that fails are written to
    the workspace's ``repeated_{table}`` and logged by path.
    """
    tables = _finished(spark, ws)
    rows = [audits.audit_repeats(df, name, *key) for name, (df, key) in tables.items()]
    found = stage.replace_table(rows[0].unionByName(rows[1]).unionByName(rows[2]), ws.table("finished_duplicates"))
    for r in found.where(~F.col("passed")).collect():
        df, key = tables[r["table_name"]]
        path = ws.table(f"repeated_{r['table_name']}")
        stage.replace_table(audits.repeated_rows(df, *key), path)
        log.warning("%s values repeat in table %s; see %s", r["repeated_keys"], r["table_name"], path)
    return found


def finished_duplicates(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Blocks and contracts that occur more than once in the finished usage
    and storage tables."""
    storage = stage.read_stage(spark, ws.storage, schemas.STORAGE_STAGE)
    key = ("block_number", "contract")
    return audits.audit_duplicates([("final", stage.read_table(spark, ws.table("final")), *key), ("storage", storage, *key)])


# Payouts ----------------------------------------------------------------------

def pay_rounds(rounds: DataFrame, ws: Workspace) -> DataFrame:
    """Store the rounds and write each month's payments as CSV, largest first:
    the files of a month follow each other by name."""
    stored = stage.replace_table(rounds, ws.table("payout_rounds"))
    order = [F.col("month"), F.col("paid_eth").desc(), F.col("contract")]
    payments = stored.where("paid_eth > 0").select("month", "contract", "paid_eth").repartitionByRange(*order).sortWithinPartitions(*order)
    amount = F.format_string("%.20f", "paid_eth").alias("paid_eth")
    payments.select("month", "contract", amount).write.partitionBy("month").option("header", True).csv(ws.payments)
    return stored

"""One job per query: each takes a SparkSession and the folder holding the
ledger tables (``traces``, ``txs``, ``state_payloads``, ``explorer_steps``,
``label_responses`` as Parquet) and returns the query's DataFrame.

Jobs that need a block range and are not given one use the span of the
chain's calls.  Parameters default to the production values.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeshare.functions.addresses import normalized, padded
from feeshare.functions.gas import GAS_PER_DIFF, GAS_PER_STEP
from feeshare.functions.ranking import global_positions
from feeshare.operators import attribution, audits, calltree, dependencies, insights, labels, months, transactions
from feeshare.plans import loads
from feeshare.plans.ledger import Ledger
from feeshare.sources import ledger as src
from feeshare.sources import schemas, stage
from feeshare.sources.lookup_csv import read_lookup_csv as read_lookup_csv_file
from feeshare.sources.report_csv import read_report_csv
from feeshare.sources.state_updates import parsed_fetches
from feeshare.sources.workspace import materialize, work_folder

log = logging.getLogger(__name__)

DEFAULT_K = 10_000
DEFAULT_LABEL_N = 1000


def _ranged(spark: SparkSession, folder: str, start=None, end=None, span_of: str = "traces") -> Ledger:
    if start is None or end is None:
        lo, hi = Ledger(spark, folder).span(span_of)
        start = lo if start is None else start
        end = hi if end is None else end
    return Ledger(spark, folder, start, end)


# Addresses -----------------------------------------------------------------

def normalize_address(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical form of every distinct contract or caller spelling."""
    t = Ledger(spark, folder).traces
    raw = t.select(F.col("contract").alias("raw")).unionByName(t.select(F.col("caller").alias("raw")))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", normalized("raw").alias("address"))


def pad_address(spark: SparkSession, folder: str) -> DataFrame:
    """Padded lookup key of every distinct canonical contract address."""
    t = Ledger(spark, folder).traces
    addresses = t.select(normalized("contract").alias("address")).where(F.col("address").isNotNull()).distinct()
    return addresses.select("address", padded("address").alias("padded"))


# Sources -------------------------------------------------------------------

def scan_traces(spark: SparkSession, folder: str, start=None, end=None, chain=src.MAINNET) -> DataFrame:
    """Calls of one chain in an inclusive block range, with the step count unnested."""
    return src.scan_traces(Ledger(spark, folder).traces, start, end, chain)


def scan_transactions(spark: SparkSession, folder: str, start=None, end=None, chain=src.MAINNET) -> DataFrame:
    """Transactions of one chain in an inclusive block range, with fee and builtin counters exposed."""
    return src.scan_transactions(Ledger(spark, folder).txs, start, end, chain)


def parse_state_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored state-update fetch: whether it is valid and its storage diffs with normalized addresses."""
    return Ledger(spark, folder).parsed_updates


# Call trees ----------------------------------------------------------------

def prepare_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Validated main-chain calls: one row per call id, missing steps as 0, the id split into its path."""
    return Ledger(spark, folder).prepared


def quarantine_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Call rows that break the id rules, with the reason they are refused."""
    return calltree.quarantine_traces(Ledger(spark, folder).scanned_traces)


def call_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Each call's parent call; validation, fee and orphaned calls are roots."""
    return calltree.call_parents(Ledger(spark, folder).prepared_by_transaction)


def exclusive_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Each call's own computation: its steps minus its direct children's."""
    return Ledger(spark, folder).exclusive


def order_call_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each call's position in its block with paths sorted parents-first."""
    return calltree.order_call_paths(Ledger(spark, folder).prepared_by_transaction)


def call_tree_roots(spark: SparkSession, folder: str) -> DataFrame:
    """The root call and depth of every call, across any depth of nesting."""
    return calltree.call_tree_roots(Ledger(spark, folder).prepared_by_transaction)


def orphan_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls whose parent call is missing from the data."""
    return calltree.orphan_calls(Ledger(spark, folder).prepared_by_transaction)


def negative_exclusive_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Calls whose own computation comes out negative, a sign of inconsistent step counts."""
    return calltree.negative_exclusive_steps(Ledger(spark, folder).exclusive)


# Metering ------------------------------------------------------------------

def storage_update_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Storage writes per block and contract from each block's latest valid state update."""
    return Ledger(spark, folder).storage_counts


def flatten_builtins(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction and builtin counter."""
    return Ledger(spark, folder).flat_builtins


def builtin_gas_per_block(spark: SparkSession, folder: str) -> DataFrame:
    """Each block's builtin usage priced in gas."""
    return Ledger(spark, folder).builtin_gas


def block_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Exact fee sum per block in wei."""
    return Ledger(spark, folder).block_fees


def steps_per_contract_block(spark: SparkSession, folder: str) -> DataFrame:
    """Own steps per block and contract, with the block total."""
    return Ledger(spark, folder).steps_per_contract_block


def diffs_per_contract_block(spark: SparkSession, folder: str) -> DataFrame:
    """Storage writes per block and contract, with the block total."""
    return Ledger(spark, folder).diffs_per_contract_block


# Attribution ---------------------------------------------------------------

def merge_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Steps and storage writes per block and contract, keeping contracts with only one of them."""
    return Ledger(spark, folder).merged_usage


def block_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Merged usage with block totals, the count of writing contracts and the block fee."""
    return Ledger(spark, folder).block_usage


def resource_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each block's split between computation and storage in proportion to their gas."""
    return Ledger(spark, folder).resource_shares


def contract_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each contract's part of its block's computation and storage shares."""
    return Ledger(spark, folder).contract_shares.select(
        "block_number", "contract", "fee_proportion_per_contract_steps", "fee_proportion_per_contract_diffs"
    )


def fees_per_contract_block(spark: SparkSession, folder: str) -> DataFrame:
    """Wei amounts per block and contract for storage (L1) and computation (L2)."""
    return Ledger(spark, folder).fee_cells


def fees_per_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Exact wei totals per contract over the range."""
    return Ledger(spark, folder).fees_per_contract


def rank_contracts(spark: SparkSession, folder: str, k: int | None = DEFAULT_K) -> DataFrame:
    """Contracts ranked by total fee in ETH, the first ``k``."""
    return Ledger(spark, folder).ranking(k)


def payout_allocations(spark: SparkSession, folder: str, rate: float = 0.10, minimum: float = 0.0, k: int | None = DEFAULT_K) -> DataFrame:
    """A flat share of each contract's fee, largest first, down to a cut-off,
    for the first ``k`` contracts of the ranking or, with None, for all."""
    return attribution.payout_allocations(Ledger(spark, folder).ranking(k), rate, minimum, k)


def block_fee_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per block: the gas of each resource, the fee split and the price of one unit of gas."""
    return attribution.block_fee_split(Ledger(spark, folder).resource_shares)


SENSITIVITY_PRICES = ((0.01, 1024), (0.005, 1024), (0.02, 1024), (0.01, 512), (0.01, 2048))


def gas_weight_sensitivity(spark: SparkSession, folder: str, prices=SENSITIVITY_PRICES, k: int = 100) -> DataFrame:
    """Top ``k`` under each pair of prices, with the contract's rank under the
    production prices (over all contracts)."""
    base = Ledger(spark, folder).keep("merged_usage")
    fees = attribution.fees_under_prices(base.priced_usage, prices)
    tops = attribution.top_per_pair(fees, k)
    everyone = attribution.in_eth(base.fees_per_contract)
    base_ranks = global_positions(everyone, attribution.rank_order(), "base_rank").select("contract", "base_rank")
    return tops.join(base_ranks, "contract", "left").select(
        "gas_per_step", "gas_per_diff", "contract", "rank", "fee_per_contract", "base_rank"
    )


def fee_share_concentration(spark: SparkSession, folder: str, ks=(1, 10, 100, 1000, 10000)) -> DataFrame:
    """Share of all attributed fees held by the top 1, 10, 100, 1000 and 10000 contracts."""
    ledger = Ledger(spark, folder)
    top = ledger.ranking(max(ks))
    return insights.fee_share_concentration(attribution.in_eth(ledger.fees_per_contract), top, ks)


def contract_fee_by_bucket(spark: SparkSession, folder: str, width: int = insights.BUCKET_WIDTH) -> DataFrame:
    """Each contract's fees per bucket of 1000 blocks."""
    return insights.contract_fee_by_bucket(Ledger(spark, folder).fee_cells, width)


def top_contract_per_bucket(spark: SparkSession, folder: str, width: int = insights.BUCKET_WIDTH) -> DataFrame:
    """The contract with the largest fee in each bucket of 1000 blocks."""
    return insights.top_contract_per_bucket(insights.contract_fee_by_bucket(Ledger(spark, folder).fee_cells, width))


def top_contracts_per_block(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` contracts with the largest fee in each block."""
    return insights.top_contracts_per_block(Ledger(spark, folder).fee_cells, k)


def approx_distinct_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and an estimate of distinct contracts per bucket of 1000 blocks."""
    return insights.approx_distinct_contracts(Ledger(spark, folder).prepared)


def approx_fee_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the fee per contract, to choose payout cut-offs."""
    return insights.approx_fee_quantiles(Ledger(spark, folder).fees_per_contract)


# Payers, users and months ---------------------------------------------------

def fee_cells_by_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Every paid fee, split between storage and computation, with the account that paid it."""
    return Ledger(spark, folder).fee_cells_by_transaction


def contract_payer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts pay for each contract's computation and how much the largest pays."""
    ledger = Ledger(spark, folder)
    return transactions.contract_payer_concentration(ledger.fee_cells_by_transaction, ledger.usage_by_transaction)


def entry_contract_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Computation fees credited to the contracts that users call directly."""
    ledger = Ledger(spark, folder).keep("usage_by_entry")
    return transactions.entry_contract_fees(ledger.usage_by_entry, ledger.charged_blocks(ledger.usage_by_entry))


def contract_fee_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each contract's fee by calendar month beside the month before; the total
    fee of blocks without a time is logged."""
    ledger = Ledger(spark, folder)
    monthly = materialize(months.monthly_fees(ledger.fee_cells, ledger.blocks), "monthly-fees")
    undated = months.undated_fee(monthly).first()["fee"]
    if undated:
        log.warning("%s wei of fees belong to blocks without a time and are in no month", undated)
    return months.contract_fee_trend(monthly)


def payout_rounds(spark: SparkSession, folder: str, rate: float = 0.10, minimum: float = 0.000135) -> DataFrame:
    """Monthly payouts that carry amounts below ``minimum`` ETH over, with each
    round's payments written as a list, largest first."""
    ledger = Ledger(spark, folder)
    rounds = months.payout_rounds(months.monthly_fees_of_all_blocks(ledger.fee_cells, ledger.blocks), rate, minimum)
    return loads.pay_rounds(rounds, _workspace(spark, "rounds"))


def payout_corrections(spark: SparkSession, folder: str, rate: float = 0.10, least_eth: float = 1e-9) -> DataFrame:
    """Contracts whose payout changed because state updates were fetched again."""
    return Ledger(spark, folder).fetch_corrections(rate, least_eth)


def call_gap_corrections(spark: SparkSession, folder: str, least_eth: float = 1e-8) -> DataFrame:
    """Contracts whose fee is off because calls or step counts are missing."""
    return Ledger(spark, folder).gap_corrections(least_eth)


def verify_published_allocations(spark: SparkSession, folder: str, published: str, rate: float = 0.10, minimum: float = 0.000135) -> DataFrame:
    """Contracts whose line in the allocation list at ``published``, a headed CSV
    with ``contract`` and ``allocation`` in ETH, is not what the ledger gives."""
    listed = read_lookup_csv_file(spark, published, ("contract", "allocation"))
    return audits.audit_allocations(listed, payout_allocations(spark, folder, rate, minimum))


# Labels --------------------------------------------------------------------

def _candidates(ledger: Ledger, n: int = DEFAULT_LABEL_N) -> DataFrame:
    return labels.label_candidates(ledger.ranking(DEFAULT_K), n)


def label_candidates(spark: SparkSession, folder: str, n: int = DEFAULT_LABEL_N) -> DataFrame:
    """The top ``n`` contracts of the ranking with their padded lookup keys."""
    return _candidates(Ledger(spark, folder), n)


def parse_label_responses(spark: SparkSession, folder: str, n: int = DEFAULT_LABEL_N) -> DataFrame:
    """One name per candidate from its latest stored lookup: the name tag, ERROR or null."""
    ledger = Ledger(spark, folder)
    return labels.parse_label_responses(_candidates(ledger, n), ledger.label_responses)


def attach_labels(spark: SparkSession, folder: str, n: int = DEFAULT_LABEL_N, k: int | None = DEFAULT_K) -> DataFrame:
    """The first ``k`` contracts of the ranking (all with None) with their
    names, or 0 when they have no label row."""
    ledger = Ledger(spark, folder)
    names = labels.parse_label_responses(_candidates(ledger, n), ledger.label_responses)
    return labels.attach_labels(ledger.ranking(k), names)


def label_coverage(spark: SparkSession, folder: str, n: int = DEFAULT_LABEL_N) -> DataFrame:
    """How many looked-up contracts, and how much of their fee, got a usable name."""
    ledger = Ledger(spark, folder)
    return labels.label_coverage(_candidates(ledger, n), ledger.label_responses, ledger.ranking(DEFAULT_K))


def payout_by_label(spark: SparkSession, folder: str, rate: float = 0.10, minimum: float = 0.0, k: int | None = DEFAULT_K) -> DataFrame:
    """Allocations summed per label, so a project with several contracts sees
    its whole share; from the first ``k`` contracts, or all with None."""
    ledger = Ledger(spark, folder)
    ranking = ledger.ranking(k)
    names = labels.parse_label_responses(labels.label_candidates(ranking, DEFAULT_LABEL_N), ledger.label_responses)
    labelled = labels.attach_labels(ranking, names)
    return labels.payout_by_label(attribution.payout_allocations(ranking, rate, minimum, k), labelled)


# Audits --------------------------------------------------------------------

def audit_block_coverage(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Whether the step, storage and final tables cover every block of the range."""
    ledger = _ranged(spark, folder, start, end).keep("exclusive", "storage_counts")
    tables = {"steps": ledger.exclusive, "storage": ledger.storage_counts, "final": ledger.block_usage}
    return audits.audit_block_coverage(tables, ledger.start, ledger.end)


def _duplicate_inputs(ledger: Ledger):
    traces = src.in_range(ledger.traces.where(F.col("chain_id") == F.lit(ledger.chain)), ledger.start, ledger.end)
    txs = src.in_range(ledger.txs.where(F.col("chain_id") == F.lit(ledger.chain)), ledger.start, ledger.end)
    valid = ledger.fetch_outcomes.where("valid").select("fetch_id")
    payloads = ledger.payloads_in_range.join(valid, "fetch_id", "left_semi")
    return [("traces", traces, "trace_id"), ("txs", txs, "tx_hash"), ("state_payloads", payloads, "block_number")]


def audit_duplicates(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Keys occurring more than once in the inputs of a range."""
    return audits.audit_duplicates(_duplicate_inputs(_ranged(spark, folder, start, end)))


def audit_finished_duplicates(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Load and finish a range, then check the stored step, storage and usage
    tables for repeated rows; a failing table's repeated values are written
    beside it."""
    ledger = _ranged(spark, folder, start, end)
    ws = _workspace(spark, "finished")
    loads.exclusive_steps_load(spark, ledger.traces, ws, ledger.start, ledger.end)
    loads.storage_diffs_load(spark, ledger.payloads, ws, ledger.start, ledger.end)
    loads.fee_report_tables(spark, ledger.txs, ws, ledger.start, ledger.end)
    return loads.audit_finished(spark, ws)


def audit_step_totals(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Own steps per block, without validation and fee calls, against the explorer's totals."""
    ledger = _ranged(spark, folder, start, end)
    return audits.audit_step_totals(ledger.exclusive, ledger.explorer_steps, ledger.start, ledger.end)


def audit_fee_conservation(spark: SparkSession, folder: str, start=None, end=None, tolerance: int = 10**8) -> DataFrame:
    """Whether attributed fees add up to collected fees within a tolerance in wei."""
    ledger = _ranged(spark, folder, start, end)
    return audits.audit_fee_conservation(ledger.fees_per_contract, ledger.block_fees, tolerance)


def failed_blocks(spark: SparkSession, folder: str, start=None, end=None, batch: int = 100) -> DataFrame:
    """Blocks of the range without a valid state-update fetch, with their batch bounds."""
    ledger = _ranged(spark, folder, start, end, span_of="state_payloads")
    return audits.failed_blocks(spark, ledger.fetch_outcomes, ledger.start, ledger.end, batch)


def fee_loss_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks whose fee is not fully attributed, with the first cause that explains it."""
    ledger = Ledger(spark, folder).keep("merged_usage")
    return audits.fee_loss_by_cause(ledger.block_fees, ledger.fee_cells, ledger.block_usage, ledger.builtin_gas)


def range_audits(spark: SparkSession, folder: str, start=None, end=None, tolerance: int = 10**8) -> DataFrame:
    """One pass/fail row per check of a finished range."""
    ledger = _ranged(spark, folder, start, end).keep("exclusive", "storage_counts")
    coverage = audits.audit_block_coverage(
        {"steps": ledger.exclusive, "storage": ledger.storage_counts, "final": ledger.block_usage},
        ledger.start,
        ledger.end,
    ).select(
        F.concat(F.lit("coverage_"), F.col("table_name")).alias("check_name"),
        "passed",
        F.col("missing_blocks").alias("findings"),
    )
    dups = audits.audit_duplicates(_duplicate_inputs(ledger)).groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([("traces",), ("txs",), ("state_payloads",)], "table_name string")
    duplicates = names.join(dups, "table_name", "left").select(
        F.concat(F.lit("duplicates_"), F.col("table_name")).alias("check_name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("findings"),
    ).withColumn("passed", F.col("findings") == 0)
    steps = audits.audit_step_totals(ledger.exclusive, ledger.explorer_steps, ledger.start, ledger.end).agg(
        F.count(F.when(~F.col("matches"), True)).cast("bigint").alias("findings")
    ).select(F.lit("step_totals").alias("check_name"), (F.col("findings") == 0).alias("passed"), "findings")
    conservation = audits.audit_fee_conservation(ledger.fees_per_contract, ledger.block_fees, tolerance).select(
        F.lit("fee_conservation").alias("check_name"),
        "passed",
        F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("findings"),
    )
    cols = ["check_name", "passed", "findings"]
    return coverage.select(*cols).unionByName(duplicates.select(*cols)).unionByName(steps.select(*cols)).unionByName(
        conservation.select(*cols)
    )


# Analyses ------------------------------------------------------------------

def contract_activity_summary(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Each contract's calls, own steps and storage writes over a range."""
    ledger = Ledger(spark, folder, start, end)
    return insights.contract_activity_summary(ledger.exclusive, ledger.storage_counts)


def function_step_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and own steps per contract and entry point."""
    return insights.function_step_usage(Ledger(spark, folder).exclusive)


def caller_contract_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted call graph between callers and contracts."""
    return insights.caller_contract_edges(Ledger(spark, folder).exclusive)


def contract_dependency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """How much other contracts build on each contract, directly or through others."""
    return dependencies.dependency_rank(insights.caller_contract_edges(Ledger(spark, folder).exclusive))


def address_spelling_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses written in more than one way across calls and storage diffs."""
    ledger = Ledger(spark, folder)
    mainnet = ledger.traces.where(F.col("chain_id") == F.lit(ledger.chain))
    diffs = parsed_fetches(ledger.payloads).where("valid").select(F.explode("raw_diffs.address").alias("raw"))
    raw = (
        mainnet.select(F.col("contract").alias("raw"))
        .unionByName(mainnet.select(F.col("caller").alias("raw")))
        .unionByName(diffs)
    )
    return insights.address_spelling_conflicts(raw).select("address", "spellings", "variants")


def unknown_builtins(spark: SparkSession, folder: str) -> DataFrame:
    """Builtin names the gas weights do not price, with their use."""
    return insights.unknown_builtins(Ledger(spark, folder).flat_builtins)


def builtin_mix_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Use and gas of each builtin per bucket of 1000 blocks."""
    return insights.builtin_mix_by_bucket(Ledger(spark, folder).flat_builtins)


def storage_keys_per_contract(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Distinct storage keys, writes and blocks per contract."""
    return insights.storage_keys_per_contract(Ledger(spark, folder, start, end).raw_state_updates)


def transaction_call_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's calls, depth, own and detached steps, and fee."""
    ledger = Ledger(spark, folder)
    return insights.transaction_call_summary(ledger.exclusive, ledger.transactions)


def tx_steps_reconciliation(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Steps each transaction reports against the steps of its top-level calls."""
    ledger = Ledger(spark, folder, start, end)
    return insights.tx_steps_reconciliation(ledger.transactions, ledger.prepared)


# Persisted stages ----------------------------------------------------------
#
# These jobs write.  Run from a folder of ledger tables, they work in a new
# folder under the session's checkpoint folder, so each run starts from empty
# stage tables.

STAGE_RANGES = ((1, 150), (100, 200))
MERGE_RANGES = ((1, 150), (100, 200), (1, 50))
RELOAD_CUTOFF = "2023-12-05 00:00:00"


def _workspace(spark: SparkSession, purpose: str) -> loads.Workspace:
    return loads.Workspace(work_folder(spark, purpose))


def exclusive_steps_load(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Load a range of calls into a new step stage; the stage's rows of the
    range."""
    ledger = _ranged(spark, folder, start, end)
    return loads.exclusive_steps_load(spark, ledger.traces, _workspace(spark, "steps"), ledger.start, ledger.end)


def storage_diffs_load(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Load a range of stored state updates into a new storage stage."""
    ledger = _ranged(spark, folder, start, end, span_of="state_payloads")
    return loads.storage_diffs_load(spark, ledger.payloads, _workspace(spark, "storage"), ledger.start, ledger.end)


def reload_failed_blocks(spark: SparkSession, folder: str, start=None, end=None, cutoff: str = RELOAD_CUTOFF) -> DataFrame:
    """Load with the fetches made before ``cutoff`` (UTC), then reload the
    failed and superseded blocks from all fetches."""
    ledger = _ranged(spark, folder, start, end, span_of="state_payloads")
    ws = _workspace(spark, "reload")
    early = ledger.payloads.where(F.col("fetched_at") < F.to_timestamp(F.lit(cutoff)))
    loads.storage_diffs_load(spark, early, ws, ledger.start, ledger.end)
    return loads.reload_failed_blocks(spark, ledger.payloads, ws, ledger.start, ledger.end)


def append_block_range(spark: SparkSession, folder: str, ranges=STAGE_RANGES) -> DataFrame:
    """Load each range in turn into one new step stage; the whole stage."""
    ledger = Ledger(spark, folder)
    ws = _workspace(spark, "append")
    for start, end in ranges:
        loads.exclusive_steps_load(spark, ledger.traces, ws, start, end)
    return stage.read_stage(spark, ws.steps, schemas.STEP_STAGE)


def replace_table(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Write the block fees of the first half of the span under a name, then
    replace them with those of ``[start, end]`` (default: the whole span)."""
    lo, hi = Ledger(spark, folder).span()
    path = f"{work_folder(spark, 'tables')}/block_fee"
    stage.replace_table(Ledger(spark, folder, lo, lo + (hi - lo) // 2).block_fees, path)
    return stage.replace_table(Ledger(spark, folder, lo if start is None else start, hi if end is None else end).block_fees, path)


def fee_report_tables(spark: SparkSession, folder: str, start=None, end=None, gas_per_step=GAS_PER_STEP, gas_per_diff=GAS_PER_DIFF) -> DataFrame:
    """Load both stages for a range, then build the derived tables; fees per
    contract."""
    ledger = _ranged(spark, folder, start, end)
    ws = _workspace(spark, "report-tables")
    loads.exclusive_steps_load(spark, ledger.traces, ws, ledger.start, ledger.end)
    loads.storage_diffs_load(spark, ledger.payloads, ws, ledger.start, ledger.end)
    return loads.fee_report_tables(spark, ledger.txs, ws, ledger.start, ledger.end, gas_per_step, gas_per_diff)


def merge_fee_cells(spark: SparkSession, folder: str, ranges=MERGE_RANGES) -> DataFrame:
    """Merge the fee cells of each range in turn into one new fee table."""
    ws = _workspace(spark, "fee-cells")
    out = None
    for start, end in ranges:
        out = loads.merge_fee_cells(spark, Ledger(spark, folder, start, end).fee_cells, ws, start, end)
    return out


def _label_list(spark: SparkSession, folder: str, n: int):
    ledger = Ledger(spark, folder)
    ws = _workspace(spark, "labels")
    return ledger, ws, loads.label_lookup(ledger.ranking(DEFAULT_K), ledger.label_responses, ws.name_list(1), n)


def label_lookup(spark: SparkSession, folder: str, n: int = DEFAULT_LABEL_N) -> DataFrame:
    """Write the name list of the top ``n`` contracts; its rows."""
    _, _, names = _label_list(spark, folder, n)
    return names.select("position", "contract", "names")


def read_lookup_csv(spark: SparkSession, folder: str, n: int = DEFAULT_LABEL_N) -> DataFrame:
    """The written name list read back as text, by header name."""
    _, ws, _ = _label_list(spark, folder, n)
    return read_lookup_csv_file(spark, ws.name_list(1))


def refresh_labels(spark: SparkSession, folder: str, cutoff=None, n: int = DEFAULT_LABEL_N) -> DataFrame:
    """A name list from the responses fetched before ``cutoff`` (default: the
    median fetch time), refreshed with all later responses."""
    ledger = Ledger(spark, folder)
    responses = ledger.label_responses
    if cutoff is None:
        cutoff_at = responses.select(F.percentile_approx("fetched_at", 0.5, 100_000).alias("c")).first()["c"]
    else:
        cutoff_at = cutoff
    cut = F.lit(cutoff_at).cast("timestamp")
    ranking = ledger.ranking(DEFAULT_K)
    ws = _workspace(spark, "labels")
    loads.label_lookup(ranking, responses.where(F.col("fetched_at") < cut), ws.name_list(1), n)
    newer = responses.where(F.col("fetched_at") >= cut)
    merged = loads.refresh_labels(ranking, ws.name_list(1), newer, ws.name_list(2), n)
    return merged.select("position", "contract", "names")


def fee_report(spark: SparkSession, folder: str, start=None, end=None, version=1, k: int = DEFAULT_K) -> DataFrame:
    """The labelled ranking of a range, written as a report in a new
    workspace, with the fee conservation audit and failed blocks recorded
    beside it."""
    return _fee_report_run(spark, folder, start, end, version, k).report


def _fee_report_run(spark, folder, start, end, version, k) -> loads.ReportRun:
    ledger = _ranged(spark, folder, start, end)
    return loads.fee_report(
        spark,
        ledger.traces,
        ledger.txs,
        ledger.payloads,
        ledger.label_responses,
        _workspace(spark, "report"),
        ledger.start,
        ledger.end,
        version,
        k,
    )


def export_report_csv(spark: SparkSession, folder: str, version=1) -> DataFrame:
    """Run the report and read its CSV file back as text."""
    run = _fee_report_run(spark, folder, None, None, version, DEFAULT_K)
    return read_report_csv(spark, run.report_file)

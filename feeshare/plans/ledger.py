"""The attribution pipeline over a folder of ledger tables.

``Ledger`` reads the raw tables once and exposes every intermediate table of
the attribution as a lazy DataFrame.  Jobs that read an intermediate more than
once have it written first, with ``keep``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeshare.functions.gas import GAS_PER_DIFF, GAS_PER_STEP
from feeshare.operators import attribution, calltree, corrections, metering, transactions
from feeshare.sources import ledger as src
from feeshare.sources.state_updates import block_state_updates, fetch_outcomes, parse_state_updates
from feeshare.sources.workspace import materialize


class Ledger:
    """Lazy attribution tables for one chain and an inclusive block range
    (open when a bound is None)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: int | None = None,
        end: int | None = None,
        chain: str = src.MAINNET,
        gas_per_step=GAS_PER_STEP,
        gas_per_diff=GAS_PER_DIFF,
        materialize: bool = True,
    ):
        self.spark = spark
        self.materialize = materialize
        self.folder = folder
        self.start = start
        self.end = end
        self.chain = chain
        self.gas_per_step = gas_per_step
        self.gas_per_diff = gas_per_diff

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        traces: DataFrame | None = None,
        txs: DataFrame | None = None,
        payloads: DataFrame | None = None,
        start: int | None = None,
        end: int | None = None,
        materialize: bool = False,
        **prices,
    ) -> "Ledger":
        """A ledger over frames already in hand (raw-table schemas) instead of
        a folder.  By default intermediates are not written out, as such
        frames are usually small hand-made inputs."""
        ledger = cls(spark, "", start, end, materialize=materialize, **prices)
        for name, df in (("traces", traces), ("txs", txs), ("payloads", payloads)):
            if df is not None:
                ledger.__dict__[name] = df
        return ledger

    def table(self, name: str) -> DataFrame:
        return src.read_table(self.spark, self.folder, name)

    # Raw tables -----------------------------------------------------------
    @cached_property
    def traces(self) -> DataFrame:
        return self.table("traces")

    @cached_property
    def txs(self) -> DataFrame:
        return self.table("txs")

    @cached_property
    def payloads(self) -> DataFrame:
        return self.table("state_payloads")

    @cached_property
    def explorer_steps(self) -> DataFrame:
        return self.table("explorer_steps")

    @cached_property
    def blocks(self) -> DataFrame:
        return self.table("blocks")

    @cached_property
    def label_responses(self) -> DataFrame:
        return self.table("label_responses")

    # Calls ----------------------------------------------------------------
    @cached_property
    def scanned_traces(self) -> DataFrame:
        return src.scan_traces(self.traces, self.start, self.end, self.chain)

    @cached_property
    def prepared_by_transaction(self) -> DataFrame:
        return calltree.prepared_by_transaction(self.scanned_traces)

    @cached_property
    def prepared(self) -> DataFrame:
        return self.prepared_by_transaction.select(*calltree.PREPARED_COLUMNS)

    def _kept(self, df: DataFrame, purpose: str) -> DataFrame:
        return materialize(df, purpose) if self.materialize else df

    def keep(self, *names: str) -> "Ledger":
        """Write the named tables now; all that build on them later read the
        files.  For jobs that use them more than once."""
        for name in names:
            self.__dict__[name] = self._kept(getattr(self, name), name.replace("_", "-"))
        return self

    @cached_property
    def exclusive(self) -> DataFrame:
        """Own steps of every call."""
        return calltree.exclusive_steps(self.prepared_by_transaction)

    @cached_property
    def usage_by_transaction(self) -> DataFrame:
        return transactions.usage_by_transaction(self.exclusive)

    @cached_property
    def usage_by_entry(self) -> DataFrame:
        return transactions.usage_by_entry(calltree.own_steps_by_transaction(self.prepared_by_transaction))

    # Transactions ---------------------------------------------------------
    @cached_property
    def scanned_txs(self) -> DataFrame:
        return src.scan_transactions(self.txs, self.start, self.end, self.chain)

    @cached_property
    def transactions(self) -> DataFrame:
        return src.distinct_transactions(self.scanned_txs)

    @cached_property
    def flat_builtins(self) -> DataFrame:
        return metering.flatten_builtins(self.transactions)

    @cached_property
    def builtin_gas(self) -> DataFrame:
        return metering.builtin_gas_per_block(self.flat_builtins)

    @cached_property
    def block_fees(self) -> DataFrame:
        return metering.block_fees(self.transactions)

    # State updates --------------------------------------------------------
    @cached_property
    def payloads_in_range(self) -> DataFrame:
        return src.in_range(self.payloads, self.start, self.end)

    @cached_property
    def parsed_updates(self) -> DataFrame:
        return parse_state_updates(self.payloads_in_range)

    @cached_property
    def fetch_outcomes(self) -> DataFrame:
        return fetch_outcomes(self.payloads_in_range)

    @cached_property
    def raw_state_updates(self) -> DataFrame:
        return block_state_updates(self.payloads, self.start, self.end, raw=True)

    @cached_property
    def storage_counts(self) -> DataFrame:
        """Storage writes per block and contract."""
        return metering.storage_update_counts(self.payloads, self.start, self.end)

    # Attribution ----------------------------------------------------------
    @cached_property
    def steps_per_contract_block(self) -> DataFrame:
        return metering.steps_per_contract_block(self.exclusive)

    @cached_property
    def diffs_per_contract_block(self) -> DataFrame:
        return metering.diffs_per_contract_block(self.storage_counts)

    @cached_property
    def merged_usage(self) -> DataFrame:
        steps = self.exclusive.withColumnRenamed("individual_steps", "steps_per_contract")
        return attribution.merge_usage(steps, self.storage_counts.withColumnRenamed("updates_per_block", "diffs_per_contract"))

    @cached_property
    def _charged_usage(self) -> DataFrame:
        return attribution.block_usage(self.merged_usage, metering.block_charges(self.transactions))

    @cached_property
    def block_usage(self) -> DataFrame:
        return self._charged_usage.drop("builtin_gas", "has_builtins")

    @cached_property
    def priced_usage(self) -> DataFrame:
        """Block usage with the block's builtin gas, of blocks with builtin counters."""
        return self._charged_usage.where("has_builtins").drop("has_builtins")

    def charged_blocks(self, steps: DataFrame) -> DataFrame:
        """Totals and charges of every block that has builtin counters, from
        rows of ``steps_per_contract`` at any grain within a block."""
        counts = self.storage_counts.withColumnRenamed("updates_per_block", "diffs_per_contract")
        charges = metering.block_charges(self.transactions).where("has_builtins").drop("has_builtins")
        return attribution.block_totals(attribution.merge_usage(steps, counts), charges)

    def _corrections(self, usage: DataFrame, names: tuple[str, str], least_eth: float, rate: float = 1.0) -> DataFrame:
        charges = metering.block_charges(self.transactions).where("has_builtins").drop("has_builtins")
        return corrections.fee_corrections(usage, charges, names, least_eth, rate, self.gas_per_step, self.gas_per_diff)

    def fetch_corrections(self, rate: float, least_eth: float) -> DataFrame:
        """Payouts by each block's first fetch against those by all fetches."""
        own = F.col("individual_steps")
        steps = self.exclusive.select("block_number", "contract", own.alias("steps_before"), own.alias("steps_after"))
        writes = corrections.writes_of_both(corrections.two_fetches(self.parsed_updates))
        return self._corrections(corrections.usage_of_both(steps, writes), ("published_eth", "corrected_eth"), least_eth, rate)

    def gap_corrections(self, least_eth: float) -> DataFrame:
        """Fees by the recorded own steps against those with gaps in the call trees closed."""
        own = calltree.own_steps_across_gaps(self.prepared_by_transaction)
        steps = own.select("block_number", "contract", F.col("individual_steps").alias("steps_before"), F.col("corrected_steps").alias("steps_after"))
        count = F.col("updates_per_block")
        writes = self.storage_counts.select("block_number", "contract", count.alias("diffs_before"), count.alias("diffs_after"))
        return self._corrections(corrections.usage_of_both(steps, writes), ("reported_eth", "corrected_eth"), least_eth)

    @cached_property
    def fee_cells_by_transaction(self) -> DataFrame:
        """The fee of every transaction; its calls are written once."""
        self.keep("usage_by_transaction")
        usage = self.usage_by_transaction
        return transactions.fee_cells_by_transaction(self.transactions, usage, self.charged_blocks(usage))

    @cached_property
    def resource_shares(self) -> DataFrame:
        return attribution.resource_shares(self.priced_usage, self.gas_per_step, self.gas_per_diff)

    @cached_property
    def contract_shares(self) -> DataFrame:
        return attribution.contract_shares(self.resource_shares)

    @cached_property
    def fee_cells(self) -> DataFrame:
        return attribution.fees_per_contract_block(self.priced_usage, self.gas_per_step, self.gas_per_diff)

    @cached_property
    def fees_per_contract(self) -> DataFrame:
        """Totals per contract; written once, as the ranking, the audits and
        the analyses all start from them."""
        return self._kept(attribution.fees_per_contract(self.fee_cells), "fees-per-contract")

    def ranking(self, k: int | None = 10_000) -> DataFrame:
        """The ranking of the top ``k`` (all with None), built once per ``k``."""
        cache = self.__dict__.setdefault("_rankings", {})
        if k not in cache:
            cache[k] = self._kept(attribution.rank_contracts(self.fees_per_contract, k), f"ranking-{k}")
        return cache[k]

    def with_prices(self, gas_per_step, gas_per_diff) -> "Ledger":
        """The same tables under other gas prices (raw tables are shared)."""
        other = Ledger(
            self.spark, self.folder, self.start, self.end, self.chain, gas_per_step, gas_per_diff, self.materialize
        )
        for name in (
            "traces", "txs", "payloads", "scanned_traces", "prepared_by_transaction", "prepared", "exclusive", "scanned_txs",
            "transactions", "flat_builtins", "builtin_gas", "block_fees", "payloads_in_range",
            "storage_counts", "steps_per_contract_block", "diffs_per_contract_block", "merged_usage",
            "_charged_usage", "block_usage", "priced_usage",
        ):
            other.__dict__[name] = getattr(self, name)
        return other

    def span(self, table: str = "traces") -> tuple[int, int]:
        """The block range of a raw table (of the chain's rows where the table
        has a chain), for jobs whose range is not given."""
        df = self.traces if table == "traces" else self.txs if table == "txs" else self.table(table)
        if "chain_id" in df.columns:
            df = df.where(F.col("chain_id") == F.lit(self.chain))
        lo, hi = src.block_span(df)
        return int(lo or 1), int(hi or 0)

"""Data checks that return findings instead of raising.

Each audit is an aggregate over a finished table; a report run can keep its
output next to the report and decide what to do with a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeshare.functions.addresses import normalized
from feeshare.functions.rows import comparable_row
from feeshare.sources.ledger import in_range


def block_coverage(df: DataFrame, table_name: str, start: int, end: int) -> DataFrame:
    """min, max and distinct blocks of a table against ``[start, end]``."""
    expected = end - start + 1
    inside = (F.col("block_number") >= start) & (F.col("block_number") <= end)
    stats = df.agg(
        F.min("block_number").alias("min_block"),
        F.max("block_number").alias("max_block"),
        F.count_distinct("block_number").alias("distinct_blocks"),
        F.count_distinct(F.when(inside, F.col("block_number"))).alias("_inside"),
    )
    missing = (F.lit(expected) - F.col("_inside")).cast("bigint")
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.col("min_block").cast("bigint").alias("min_block"),
        F.col("max_block").cast("bigint").alias("max_block"),
        F.col("distinct_blocks").cast("bigint").alias("distinct_blocks"),
        F.lit(expected).cast("bigint").alias("expected_blocks"),
        missing.alias("missing_blocks"),
        F.coalesce(
            (F.col("min_block") == start) & (F.col("max_block") == end) & (missing == 0), F.lit(False)
        ).alias("passed"),
    )


def audit_block_coverage(tables: dict[str, DataFrame], start: int, end: int) -> DataFrame:
    """One coverage row per named table."""
    rows = [block_coverage(df, name, start, end) for name, df in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def duplicate_keys(df: DataFrame, table_name: str, *key: str) -> DataFrame:
    """Key values occurring in more than one row; ``identical`` when all the
    rows are equal in every column.

    The values of several key columns are joined by ``|``.  Rows are compared by
    their digests, so long texts are not shuffled."""
    whole = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    row = F.sha2(F.to_json(comparable_row(df), whole), 256)
    value = F.concat_ws("|", *(F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in key)) if len(key) > 1 else F.col(key[0]).cast("string")
    return (
        df.select(*key, row.alias("_row"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            value.alias("key_value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        )
    )


def audit_duplicates(tables: list[tuple]) -> DataFrame:
    """Duplicate keys of several tables: ``(table_name, frame, key column, ...)``."""
    parts = [duplicate_keys(df, name, *key) for name, df, *key in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_rows(df: DataFrame, *key: str) -> DataFrame:
    """Values of ``key`` that several rows share, nulls being equal, with the
    number of those rows."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def audit_repeats(df: DataFrame, table_name: str, *key: str) -> DataFrame:
    """One row on how often the rows of a table repeat each other in ``key``."""
    repeated = F.col("occurrences") > 1
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.when(repeated, True)).cast("bigint").alias("repeated_keys"),
        F.count(F.lit(1)).alias("_values"),
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "repeated_keys",
        (F.col("row_count") - F.col("_values")).cast("bigint").alias("extra_rows"),
        (F.col("repeated_keys") == 0).alias("passed"),
    )


def audit_step_totals(exclusive: DataFrame, expected: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Per explorer block: own steps of calls whose id has neither ``v`` nor
    ``f``, against the explorer's total."""
    ours = (
        exclusive.where(~F.col("trace_id").contains("v") & ~F.col("trace_id").contains("f"))
        .groupBy("block_number")
        .agg(F.sum("individual_steps").cast("bigint").alias("actual"))
    )
    exp = in_range(expected, start, end).select("block_number", F.col("steps").alias("expected"))
    return exp.join(ours, "block_number", "left").select(
        "block_number",
        "expected",
        "actual",
        (F.col("actual") - F.col("expected")).alias("difference"),
        F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)).alias("matches"),
    )


def audit_fee_conservation(fees: DataFrame, block_fees: DataFrame, tolerance: int = 10**8) -> DataFrame:
    """Attributed against collected fees in wei; passes within the tolerance.

    Each side is one global aggregate; the two one-row results are stacked
    and folded into one row, so no join is needed."""
    wei = "decimal(38,0)"
    collected = block_fees.agg(
        F.sum("block_fee").cast(wei).alias("collected"), F.lit(None).cast(wei).alias("attributed")
    )
    attributed = fees.agg(
        F.lit(None).cast(wei).alias("collected"),
        (F.coalesce(F.sum("l1_fee_per_contract"), F.lit(0)) + F.coalesce(F.sum("l2_fee_per_contract"), F.lit(0)))
        .cast(wei)
        .alias("attributed"),
    )
    both = collected.unionByName(attributed).agg(
        F.max("collected").alias("collected"), F.max("attributed").alias("attributed")
    )
    diff = (F.col("attributed") - F.coalesce(F.col("collected"), F.lit(0))).cast(wei)
    return both.select(
        "collected",
        "attributed",
        diff.alias("difference"),
        F.coalesce(F.abs(diff) <= F.lit(tolerance), F.lit(False)).alias("passed"),
    )


def audit_allocations(listed: DataFrame, expected: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Findings of a published allocation list against calculated allocations.

    ``listed`` has ``contract``, in any spelling, and ``allocation`` in ETH, as
    text; ``expected`` has ``contract`` and ``allocation_eth``.  A contract's first
    finding counts: ``unexpected``, ``missing``, ``repeated`` or ``wrong_amount``
    (off by more than a relative ``tolerance``, or not a number).  Lines without a
    valid address are left out.
    """
    lines = listed.select(normalized("contract").alias("contract"), F.expr("try_cast(allocation AS double)").alias("eth")).where("contract IS NOT NULL")
    published = lines.groupBy("contract").agg(F.sum("eth").alias("published_eth"), F.count(F.lit(1)).alias("lines"))
    wanted = expected.where("contract IS NOT NULL").select("contract", F.col("allocation_eth").alias("expected_eth"))
    close = F.abs(F.col("published_eth") - F.col("expected_eth")) <= tolerance * F.abs("expected_eth")
    finding = (
        F.when(F.col("expected_eth").isNull(), "unexpected")
        .when(F.col("lines").isNull(), "missing")
        .when(F.col("lines") > 1, "repeated")
        .when(~F.coalesce(close, F.lit(False)), "wrong_amount")
    )
    found = published.join(wanted, "contract", "full").withColumn("finding", finding)
    return found.where("finding IS NOT NULL").select("contract", "finding", "published_eth", "expected_eth")


def failed_blocks(spark: SparkSession, outcomes: DataFrame, start: int, end: int, batch: int = 100) -> DataFrame:
    """Blocks of ``[start, end]`` without a valid fetch, with their batch.

    ``outcomes`` is one row per fetch with ``fetched`` and ``valid`` flags.
    """
    per_block = (
        in_range(outcomes, start, end)
        .groupBy("block_number")
        .agg(F.max(F.col("valid").cast("int")).alias("_valid"), F.max(F.col("fetched").cast("int")).alias("_fetched"))
    )
    blocks = spark.range(start, end + 1).select(F.col("id").alias("block_number"))
    reason = (
        F.when(F.col("_valid").isNull(), "never_fetched")
        .when(F.col("_fetched") == 0, "fetch_failed")
        .when(F.col("_valid") == 0, "malformed")
    )
    batch_start = F.lit(start) + F.lit(batch) * F.floor((F.col("block_number") - F.lit(start)) / F.lit(batch))
    return (
        blocks.join(per_block, "block_number", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "block_number",
            batch_start.cast("bigint").alias("batch_start"),
            F.least(batch_start + F.lit(batch - 1), F.lit(end)).cast("bigint").alias("batch_end"),
            "reason",
        )
    )


def fee_loss_by_cause(
    block_fees: DataFrame, cells: DataFrame, usage: DataFrame, gas: DataFrame
) -> DataFrame:
    """Blocks whose collected fee is not fully attributed, with the first
    cause that explains it."""
    attributed = cells.groupBy("block_number").agg(
        F.coalesce(
            F.sum(F.coalesce("l1_fee_per_contract_per_block", F.lit(0)) + F.coalesce("l2_fee_per_contract_per_block", F.lit(0))),
            F.lit(0),
        ).cast("decimal(38,0)").alias("attributed"),
        F.count(F.lit(1)).alias("_cells"),
    )
    used = usage.groupBy("block_number").agg(F.max("steps_per_block").alias("_steps"))
    priced = gas.select("block_number", F.col("builtin_gas").alias("_gas"), F.lit(True).alias("_has_gas"))
    base = (
        block_fees.where(F.col("block_fee") > 0)
        .join(attributed, "block_number", "left")
        .withColumn("attributed", F.coalesce("attributed", F.lit(0).cast("decimal(38,0)")))
        .withColumn("_cells", F.coalesce("_cells", F.lit(0)))
        .withColumn("lost", (F.col("block_fee") - F.col("attributed")).cast("decimal(38,0)"))
        .where(F.abs(F.col("lost")) > F.col("_cells"))
        .join(used.withColumn("_used", F.lit(True)), "block_number", "left")
        .join(priced, "block_number", "left")
    )
    cause = (
        F.when(F.col("_used").isNull(), "no_usage")
        .when(F.col("_has_gas").isNull(), "no_builtin_gas")
        .when(F.col("_gas").isNull(), "null_builtin_gas")
        .when(F.col("_steps") == 0, "no_steps")
        .otherwise("other")
    )
    return base.select("block_number", "block_fee", "attributed", "lost", cause.alias("cause"))

"""Stored state updates.

Each fetch of a block's state update is kept as the JSON text the node
returned.  A fetch is valid when its text is one JSON object with a storage-diff
array whose elements each carry a string address and an entry array; what the
entries hold doesn't matter.  Of a block's valid fetches, the latest (ties: larger fetch id)
is the block's state update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.functions.addresses import normalized
from feeshare.functions.json_text import json_object
from feeshare.sources.ledger import in_range


def parsed_fetches(payloads: DataFrame) -> DataFrame:
    """Per fetch: whether it returned anything, whether it is valid, and its
    storage diffs as stored (null unless valid)."""
    docs = payloads.select(
        "fetch_id",
        "block_number",
        "fetched_at",
        F.col("payload").isNotNull().alias("fetched"),
        F.try_variant_get(json_object(F.col("payload")), "$.state_diff.storage_diffs", "array<variant>").alias("_found"),
    )
    text = lambda v, name: F.try_variant_get(v, f"$.{name}", "string")
    entries = lambda d: F.try_variant_get(d, "$.storage_entries", "array<variant>")
    diffs = F.transform(
        "_found",
        lambda d: F.struct(
            text(d, "address").alias("address"),
            F.transform(entries(d), lambda e: F.struct(text(e, "key").alias("key"), text(e, "value").alias("value"))).alias("storage_entries"),
        ),
    )
    well_formed = F.forall(
        "_found",
        lambda d: (F.schema_of_variant(F.try_variant_get(d, "$.address", "variant")) == "STRING") & entries(d).isNotNull(),
    )
    valid = F.coalesce(F.col("_found").isNotNull() & well_formed, F.lit(False))
    return docs.select(
        "fetch_id",
        "block_number",
        "fetched_at",
        "fetched",
        valid.alias("valid"),
        F.when(valid, diffs).alias("raw_diffs"),
    )


def parse_state_updates(payloads: DataFrame) -> DataFrame:
    """One row per fetch: validity and, for valid ones, every storage diff in
    payload order with its normalized address and entry count."""
    parsed = parsed_fetches(payloads)
    diffs = F.transform(
        "raw_diffs",
        lambda d: F.struct(
            normalized(d.getField("address")).alias("address"),
            F.size(d.getField("storage_entries")).cast("bigint").alias("entries"),
        ),
    )
    return parsed.select("fetch_id", "block_number", "fetched_at", "valid", diffs.alias("diffs"))


def fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Per fetch: whether it returned anything and whether it is valid."""
    return parsed_fetches(payloads).select("fetch_id", "block_number", "fetched_at", "fetched", "valid")


def block_state_updates(payloads: DataFrame, start: int | None = None, end: int | None = None, raw: bool = False) -> DataFrame:
    """Each block's state update: its latest valid fetch.

    Returns ``block_number, fetch_id, fetched_at`` and ``diffs`` (parsed as in
    ``parse_state_updates``) or, with ``raw``, the diff structs as stored
    (address spelling and storage entries kept).  Fetches per block are few,
    and ``max_by`` keeps one candidate per block in each map-side partial.
    """
    payloads = in_range(payloads, start, end)
    parsed = parse_state_updates(payloads) if not raw else parsed_fetches(payloads).withColumnRenamed("raw_diffs", "diffs")
    # Invalid fetches get a null ordering, which max_by skips; filtering them
    # out first would be pushed below the parse and repeat it per condition.
    order = F.when(F.col("valid"), F.struct("fetched_at", "fetch_id"))
    return (
        parsed.groupBy("block_number")
        .agg(F.max_by(F.struct("fetch_id", "fetched_at", "diffs"), order).alias("u"), F.max(order).alias("_best"))
        .where(F.col("_best").isNotNull())
        .select("block_number", "u.fetch_id", "u.fetched_at", "u.diffs")
    )

"""Contract names from stored explorer lookups.

The top of the ranking is looked up by padded address; each response is kept
as stored.  A candidate's name comes from its latest response (largest
request id): the ``name_tag`` of a 200 answer exactly as sent, ``ERROR`` for
any other status, null when never looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.functions.json_text import json_object
from feeshare.functions.addresses import normalized, padded

ERROR = "ERROR"
UNMATCHED = "0"


def label_candidates(ranking: DataFrame, n: int = 1000) -> DataFrame:
    """Ranked contracts with rank <= n and the padded lookup key."""
    return ranking.where(F.col("rank") <= F.lit(n)).select(
        F.col("rank").cast("bigint").alias("position"),
        "contract",
        padded("contract").alias("padded"),
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest response per normalized address."""
    return (
        responses.withColumn("contract", normalized("address"))
        .groupBy("contract")
        .agg(F.max_by(F.struct("request_id", "status_code", "body"), "request_id").alias("r"))
        .select("contract", "r.request_id", "r.status_code", "r.body")
    )


def name_tag(body) -> F.Column:
    """``name_tag`` of a JSON object body; null when the body is not one."""
    return F.try_variant_get(json_object(body), "$.name_tag", "string")


def resolve_candidates(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Candidates with the status and body of their chosen response."""
    return candidates.join(latest_responses(responses), "contract", "left")


def name_list(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """One name per candidate with the request it came from
    (``position, contract, names, request_id``)."""
    r = resolve_candidates(candidates, responses)
    names = F.when(F.col("status_code") == 200, name_tag(F.col("body"))).when(
        F.col("status_code").isNotNull(), F.lit(ERROR)
    )
    return r.select("position", "contract", names.alias("names"), "request_id")


def parse_label_responses(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """One name per candidate (``position, contract, names``)."""
    return name_list(candidates, responses).select("position", "contract", "names")


def refresh_name_list(candidates: DataFrame, existing: DataFrame, newer: DataFrame) -> DataFrame:
    """Upsert newer responses into an existing name list.

    ``existing`` is a stored name list (text columns, as read back from its
    CSV, including ``request_id``); ``newer`` holds only responses not seen
    when it was built.  Per candidate, the entry from the larger request id
    wins, so the result equals a lookup over all responses without resolving
    the old ones again.
    """
    old = existing.select(
        F.col("contract"),
        F.col("names").alias("_old_names"),
        F.col("request_id").cast("bigint").alias("_old_request"),
    )
    fresh = name_list(candidates, newer).where(F.col("request_id").isNotNull()).select(
        "contract", F.col("names").alias("_new_names"), F.col("request_id").alias("_new_request")
    )
    merged = candidates.select("position", "contract").join(old, "contract", "left").join(fresh, "contract", "left")
    take_new = F.col("_new_request").isNotNull() & (
        F.col("_old_request").isNull() | (F.col("_new_request") > F.col("_old_request"))
    )
    return merged.select(
        "position",
        "contract",
        F.when(take_new, F.col("_new_names")).otherwise(F.col("_old_names")).alias("names"),
        F.when(take_new, F.col("_new_request")).otherwise(F.col("_old_request")).alias("request_id"),
    )


def attach_labels(ranking: DataFrame, labels: DataFrame) -> DataFrame:
    """Every ranked contract with the names of its lowest-position label row,
    ``"0"`` when no row matches and null when the matching name is null."""
    best = (
        labels.withColumn("contract", normalized("contract"))
        .where(F.col("contract").isNotNull())
        .groupBy("contract")
        .agg(F.min_by(F.struct("names"), F.col("position").cast("bigint")).alias("_label"))
    )
    joined = ranking.join(best, "contract", "left")
    return joined.select(
        *ranking.columns,
        F.when(F.col("_label").isNull(), F.lit(UNMATCHED)).otherwise(F.col("_label.names")).alias("names"),
    )


def label_coverage(candidates: DataFrame, responses: DataFrame, fees: DataFrame) -> DataFrame:
    """Looked-up contracts and their fee by lookup outcome.

    ``fees`` has ``contract, fee_per_contract`` (the ranking)."""
    r = resolve_candidates(candidates, responses)
    name = name_tag(F.col("body"))
    outcome = (
        F.when(F.col("status_code").isNull(), "not_looked_up")
        .when(F.col("status_code") != 200, "error")
        .when(name.isNull(), "null_name")
        .when(name.rlike(r"\S"), "named")
        .otherwise("blank_name")
    )
    with_fee = r.join(fees.select("contract", "fee_per_contract"), "contract", "left")
    return with_fee.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("contracts"),
        F.sum("fee_per_contract").alias("fee_eth"),
    )


def payout_by_label(allocations: DataFrame, labelled: DataFrame) -> DataFrame:
    """Allocations summed per exact label value (null labels form a group)."""
    names = labelled.select("contract", F.col("names").alias("label"))
    return (
        allocations.join(names, "contract", "left")
        .groupBy("label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("contracts"), F.sum("allocation_eth").alias("allocation_eth"))
    )

"""How much contracts build on each other, from the call graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.sources.workspace import materialize

FOLLOWED = 0.85


def _links(edges: DataFrame) -> DataFrame:
    """Calls between two different contracts, with their share of the caller's calls."""
    between = edges.where("caller IS NOT NULL AND contract IS NOT NULL AND caller <> '0x0' AND caller <> contract")
    made = between.groupBy("caller").agg(F.sum("calls").alias("made"))
    return between.join(made, "caller").select("caller", "contract", "calls", (F.col("calls") / F.col("made")).alias("share"))


def dependency_rank(edges: DataFrame, followed: float = FOLLOWED, tolerance: float = 1e-4) -> DataFrame:
    """Score each contract by where a walk along calls ends up.

    The walk follows a call of its contract, weighted by number, with the chance
    ``followed``; else, and where a contract calls nobody, it goes on at any
    contract.  Scores add up to 1.  ``edges`` has ``caller``, ``contract`` and
    ``calls``; calls by users (``0x0``) and of a contract to itself don't count.

    Scores are sums over walks of growing length, added up one length at a time.
    ``step`` is what the last length added.  All later ones add at most
    ``step * r / (1 - r)`` to a contract, and at least the same with the smallest
    ratio, when no contract's step was over ``r`` times the one before.  It stops
    when the two bounds are within ``tolerance`` of every score, and takes their middle.
    The bound that the steps' total sets ends it in any case.
    """
    links = materialize(_links(edges), "call-links")
    ends = links.select("contract", F.lit(1).alias("callers"), "calls").unionByName(
        links.select(F.col("caller").alias("contract"), F.lit(0).alias("callers"), F.lit(0).alias("calls"))
    )
    totals = ends.groupBy("contract").agg(F.sum("callers").cast("bigint").alias("callers"), F.sum("calls").cast("bigint").alias("incoming_calls"))
    totals = materialize(totals, "call-totals")

    scores = totals.select("contract", F.lit(1.0).alias("score"), F.lit(1.0).alias("step"))
    while True:
        walked = scores.where("step > 0").select(F.col("contract").alias("caller"), "step").join(links, "caller")
        added = walked.groupBy("contract").agg((F.sum(F.col("step") * F.col("share")) * followed).alias("added"))
        gain = F.coalesce("added", F.lit(0.0))
        grown = scores.join(added, "contract", "left").select("contract", (F.col("score") + gain).alias("score"), gain.alias("step"), F.col("step").alias("last"))
        grown = materialize(grown, "call-scores")
        ratio = F.when(F.col("last") > 0, F.col("step") / F.col("last"))
        now = grown.agg(F.max(ratio).alias("most"), F.min(ratio).alias("least"), F.max(F.col("step") / F.col("score")).alias("part"), F.sum("step").alias("left")).first()
        scores = grown.drop("last")
        if not now["left"] or now["left"] * followed / (1 - followed) <= tolerance:
            rest = 0.0
            break
        if now["most"] < 1:
            high, low = (r / (1 - r) for r in (now["most"], now["least"]))
            rest = (high + low) / 2
            if now["part"] * (high - low) / 2 <= tolerance:
                break
    final = F.col("score") + F.col("step") * rest
    whole = scores.agg(F.sum(final).alias("whole"))
    return scores.crossJoin(F.broadcast(whole)).select("contract", (final / F.col("whole")).alias("score")).join(totals, "contract")

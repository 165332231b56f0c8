"""Groups of alike texts from buckets of candidates, however large a bucket is.

Texts that may be alike share buckets.  Every member of a bucket is first
compared with one head only: the member that meets most others, which in a
group of edited copies is the text that the edits started from.  That leaves
pairs of members that are still in different groups.  Buckets of a few members
compare them all.  In larger ones a sketch of each text rules most pairs out
before they become rows.  Every part of a text flips one bit of its sketch, so two
sketches never differ in more bits than the texts do in parts.  Copies whose edits
are their own are thus told apart without being read again, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeshare.llm.components import connected
from feeshare.llm.words import SKETCH
from feeshare.sources.workspace import materialize

# Members that may all be compared: at most so many pairs for each of them.
FEW = 32


def shared_buckets(members: DataFrame) -> DataFrame:
    """Rows of ``members`` (key, id, size) whose bucket holds several ids, with its size ``n``."""
    busy = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    return members.join(busy.select("key", "n"), "key")


def bucket_heads(shared: DataFrame) -> DataFrame:
    """The member of each bucket that meets most others over all its buckets."""
    reach = shared.groupBy("id").agg((-F.sum("n")).alias("reach"))
    first = F.min(F.struct("reach", "id"))
    return shared.join(reach, "id").groupBy("key").agg(first.alias("h")).select("key", F.col("h.id").alias("head"))


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def pairs_in_small(rest: DataFrame) -> DataFrame:
    """All pairs across groups in buckets of at most ``FEW`` members."""
    few = rest.where(F.col("n") <= FEW).select("key", "id", "own")
    x, y = few.alias("x"), few.alias("y")
    return x.join(y, "key").where("x.own < y.own").select(*_ordered("x.id", "y.id"))


def pairs_in_large(rest: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs across groups in larger buckets whose sketches are near enough."""
    bits = [F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH)]
    many = rest.where(F.col("n") > FEW).join(sketches.select("id", *bits), "id")
    x, y = many.alias("x"), many.alias("y")
    differ = sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(SKETCH)), F.lit(0))
    near = differ <= (1 - similarity) / (1 + similarity) * (F.col("x.size") + F.col("y.size")) + 0.001
    return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.own") < F.col("y.own")) & near).select(*_ordered("x.id", "y.id"))


def alike_groups(
    members: DataFrame,
    texts: DataFrame,
    alike: Callable[[str, str], Column],
    sketches: DataFrame,
    similarity: float,
) -> DataFrame:
    """The group (node, component) of every id that is linked to another.

    ``members`` gives the buckets of each id and the summed weight of its parts
    (key, id, size), ``texts`` the texts by id.  ``alike`` is the similarity of
    two text columns: shared weight over united weight.  ``sketches`` holds the
    texts' sketches (``words.sketch``) by id.
    """
    shared = materialize(shared_buckets(members), "shared-buckets")
    heads = materialize(bucket_heads(shared), "heads")

    def compare(pairs: DataFrame, purpose: str) -> DataFrame:
        left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
        right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
        return materialize(pairs.join(right, "b").join(left, "a").select("a", "b", alike("left", "right").alias("alike")), purpose)

    first = shared.join(heads, "key").where("id <> head").select(*_ordered("id", "head")).distinct()
    compared = compare(first, "compared")
    links = compared.where(F.col("alike") >= similarity).select("a", "b")
    groups = connected(links)

    # Buckets whose members are not yet all in one group.
    placed = shared.join(groups, F.col("id") == F.col("node"), "left").select("key", "id", "size", "n", F.coalesce("component", "id").alias("own"))
    mixed = placed.groupBy("key").agg(F.min("own").alias("least"), F.max("own").alias("most")).where("least < most").select("key")
    rest = materialize(placed.join(mixed, "key"), "mixed-buckets")
    across = pairs_in_small(rest).union(pairs_in_large(rest, sketches, similarity)).distinct()
    more = compare(across.join(compared, ["a", "b"], "left_anti"), "compared-more").where(F.col("alike") >= similarity).select("a", "b")
    return groups if more.isEmpty() else connected(links.union(more))

"""Call paths.

A call id is ``{block}_{tx}_{i}_{j}...``: the block number, the transaction's
index in the block, then the index of each nested call.  A segment ``v`` is the
transaction's validation call and ``f`` its fee payment; both hang off the
transaction but are not part of its execution tree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last segments of calls that are never subtracted from their parent.
DETACHED_SEGMENTS = ("v", "f")
SEPARATOR = "_"


def path(trace_id: Column | str) -> Column:
    """The call id split into its segments, kept as text."""
    trace_id = F.col(trace_id) if isinstance(trace_id, str) else trace_id
    return F.split(trace_id, SEPARATOR)


def transaction_id(trace_id: Column | str) -> Column:
    """First two segments: block and transaction index."""
    return F.array_join(F.slice(path(trace_id), 1, 2), SEPARATOR)


def candidate_parent(p: Column) -> Column:
    """The path without its last segment, joined back into an id."""
    return F.array_join(F.slice(p, 1, F.size(p) - 1), SEPARATOR)


def links_to_parent(p: Column, detached=DETACHED_SEGMENTS) -> Column:
    """True when a call of this path is attached to its candidate parent.

    That needs at least three segments and a last segment that is not a
    detached marker; whether the parent row exists is checked by a join.
    """
    return (F.size(p) >= 3) & ~F.element_at(p, -1).isin(*detached)


def is_detached(trace_id: Column | str, detached=DETACHED_SEGMENTS) -> Column:
    """True when any segment of the id is a detached marker."""
    p = path(trace_id)
    cond = F.lit(False)
    for seg in detached:
        cond = cond | F.array_contains(p, seg)
    return cond


def has_bad_shape(trace_id: Column | str, block_number: Column | str) -> Column:
    """Id with an empty segment, fewer than two segments, or a first segment
    that is not the block number in decimal."""
    trace_id = F.col(trace_id) if isinstance(trace_id, str) else trace_id
    block_number = F.col(block_number) if isinstance(block_number, str) else block_number
    p = path(trace_id)
    bad = (
        (F.size(p) < 2)
        | F.exists(p, lambda s: s == "")
        | (F.element_at(p, 1) != block_number.cast("string"))
    )
    return F.coalesce(bad, F.lit(True))


def block_bucket(block_number: Column | str, width: int) -> Column:
    """Bucket of ``width`` blocks; blocks 1 to ``width`` are bucket 0."""
    block_number = F.col(block_number) if isinstance(block_number, str) else block_number
    return F.floor((block_number - F.lit(1)) / F.lit(width)).cast("bigint")

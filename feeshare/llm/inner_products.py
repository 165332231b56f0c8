"""Exact search for the largest inner products.

Vectors are dealt into blocks by descending length, and queries into blocks of
their own.  The longest candidates are scored first; the scores found set a
bar that later blocks must pass.  A candidate can reach at most the product of
the two lengths (Cauchy-Schwarz).  After a rotation onto the singular vectors,
which puts most of the length into the first components, a partial sum plus
the product of the remaining lengths bounds it more closely.  Only what is left
is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeshare.sources.workspace import materialize

BLOCK = 4096
QUERY_BLOCK = 512
LEAD = 16
_EXACT = 2.0**53


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if any is null or not finite."""
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fit, F.transform(vector, lambda x: F.call_function("floor", x.cast("double") * scale).cast("double")))


def _matrix(blob: bytes, width: int) -> np.ndarray:
    return np.frombuffer(blob, np.float64).reshape(-1, width)


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, held within the range of a long."""
    if not a.size or not b.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    ints = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object)
    return np.clip(ints(a) @ ints(b).T, -(2**63), 2**63 - 1).astype(np.int64)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, bars: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of one block for each query: query number, id, score.

    ``vectors`` come by descending length.  Scores below a query's bar may be left out.
    """
    slack = 1e-6
    q_long, v_long = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    q_turned, v_turned = queries @ rotation, vectors @ rotation
    q_rest, v_rest = np.linalg.norm(q_turned[:, LEAD:], axis=1), np.linalg.norm(v_turned[:, LEAD:], axis=1)
    found: list[tuple[np.ndarray, ...]] = []
    bars = bars.copy()
    for at in range(0, len(ids), QUERY_BLOCK):
        part = slice(at, at + QUERY_BLOCK)
        alive = np.flatnonzero(q_long * v_long[at] * (1 + slack) + slack >= bars)
        if not len(alive):
            if (q_long * v_long[at] * (1 + slack) + slack < bars).all():
                break
            continue
        most = q_turned[alive, :LEAD] @ v_turned[part, :LEAD].T + np.outer(q_rest[alive], v_rest[part])
        reach = most + slack * (1 + np.outer(q_long[alive], v_long[part])) >= bars[alive, None]
        use = np.flatnonzero(reach.any(axis=0))
        if not len(use):
            continue
        score = _dot(queries[alive], vectors[part][use])
        q, v = np.nonzero(reach[:, use] & (query_ids[alive, None] != ids[part][use][None, :]))
        found.append((alive[q], ids[part][use][v], score[q, v]))
        if found and len(q):
            all_q, all_v, all_s = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((all_v, -all_s, all_q))
            all_q, all_v, all_s = all_q[order], all_v[order], all_s[order]
            first = np.searchsorted(all_q, all_q)
            top = np.arange(len(all_q)) - first < k
            found = [(all_q[top], all_v[top], all_s[top])]
            full = np.flatnonzero(np.arange(len(all_q)) - first == k - 1)
            bars[all_q[full]] = np.maximum(bars[all_q[full]], all_s[full])
    return found[0] if len(found) == 1 else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def rotation_of(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all ``vectors`` together, from their ``width`` by ``width`` moments."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = np.zeros((batch.num_rows, width))
            for row, v in zip(m, batch.column(0), strict=True):
                x = v.values.to_numpy(zero_copy_only=False)
                row[: len(x)] = x / max(1.0, np.abs(x).max(initial=0))
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select("v").mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas()
    return np.linalg.svd(sums["value"].to_numpy().reshape(width, width))[0] if len(sums) else np.eye(width)


def _packed(rows: DataFrame, width: int, size: int) -> DataFrame:
    """Rows of a partition, in order, as blocks of ``size``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        bars: list[float] = []
        m: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            padded = np.zeros((len(m), width))
            for row, x in zip(padded, m, strict=True):
                row[: len(x)] = x
            long = float(np.linalg.norm(padded, axis=1).max())
            return pa.RecordBatch.from_pydict({"long": [long], "ids": [np.array(ids, np.int64).tobytes()], "bars": [np.array(bars).tobytes()], "m": [padded.tobytes()]})

        for batch in batches:
            for i, v, bar in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                ids.append(i)
                bars.append(bar)
                m.append(v.values.to_numpy(zero_copy_only=False))
                if len(ids) == size:
                    yield block()
                    ids, bars, m = [], [], []
        if ids:
            yield block()

    return rows.mapInArrow(pack, "long double, ids binary, bars binary, m binary")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    Queries are the rows where ``is_query`` holds; a query is no candidate of its
    own, nor is any row with its id.  Components become ``floor(256 * x)`` first,
    so scores are whole and exact.  Vectors that are null, have a null id or
    hold a null or non-finite component take no part; shorter ones count as
    padded with zeros.  Ties go to the smaller id.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col)).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asked")).where("id IS NOT NULL AND v IS NOT NULL")
    rows = materialize(rows.withColumn("long", F.sqrt(F.aggregate("v", F.lit(0.0), lambda t, x: t + x * x))), "vectors")
    width = max(LEAD, rows.agg(F.max(F.size("v"))).first()[0] or 0)
    rotation = spark.sparkContext.broadcast(rotation_of(rows, width))

    sorted_rows = rows.repartitionByRange(F.col("long").desc(), "id").sortWithinPartitions(F.col("long").desc(), "id")
    blocks = materialize(_packed(sorted_rows.select("id", "v", F.lit(0.0).alias("bar")), width, BLOCK).withColumn("block", F.monotonically_increasing_id()), "blocks")

    def scored(pairs: DataFrame) -> DataFrame:
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                    get = lambda name, row=row: row.column(name)[0].as_buffer()
                    asked = np.frombuffer(get("q_ids"), np.int64)
                    q, v, s = best_of_block(_matrix(get("q_m"), width), asked, np.frombuffer(get("q_bars")), _matrix(get("m"), width), np.frombuffer(get("ids"), np.int64), rotation.value, k)
                    yield pa.RecordBatch.from_arrays([pa.array(asked[q]), pa.array(v), pa.array(s)], ["query_id", "vec_id", "score"])

        return pairs.mapInArrow(score, "query_id long, vec_id long, score long")

    def queries(bars: DataFrame | None) -> DataFrame:
        asked = rows.where("asked").select("id", "v")
        asked = asked.withColumn("bar", F.lit(float("-inf"))) if bars is None else asked.join(bars, "id", "left").select("id", "v", F.coalesce("bar", F.lit(float("-inf"))).alias("bar"))
        return _packed(asked, width, QUERY_BLOCK).select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "bars", "m")))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    longest = blocks.orderBy(F.desc("long"), "block").limit(1)
    # Every block of queries meets every block of candidates: the search's own size.
    first = materialize(scored(queries(None).join(F.broadcast(longest))), "first-scores")
    bars = first.withColumn("r", F.row_number().over(best)).where(F.col("r") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("bar"))
    asked = materialize(queries(bars), "queries")
    later = blocks.join(longest.select("block"), "block", "left_anti").repartition(F.col("block"))
    found = first.union(scored(later.join(asked)))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

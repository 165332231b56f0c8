"""Document quality from random-indexing word vectors and a small network.

Every token sums sparse random index vectors of its neighbours over the whole
corpus, so tokens used alike get similar vectors.  A document is the mean of
its tokens' vectors and of the products of neighbouring ones; a two-layer
network turns that into a probability, calibrated by one temperature.

Tokens share ``2**TABLE_BITS`` rows by their hash, which bounds the vectors'
size whatever the vocabulary.  Runs of punctuation are tokens too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.llm import words

TABLE_BITS = 14
DIMENSIONS = 32
REACH = 2
MAX_TRAINING_ROWS = 20_000

#: Letters and digits form one kind of token, other printing characters another.
CLASSES = words.WORD.copy()
CLASSES[33:127][CLASSES[33:127] == 0] = 2


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    return words.hashes(texts, lower=False, classes=CLASSES)


def _context_sums(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the neighbours' index vectors, a row for each table entry."""
    row = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64) * DIMENSIONS
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    size = DIMENSIONS << TABLE_BITS
    total = np.zeros(size)
    # Two nonzero entries of +1 or -1 in each index vector, all read from the hash.
    spots = [((hashes >> np.uint64(s)) % np.uint64(DIMENSIONS)).astype(np.int64) for s in (3, 13)]
    signs = [((hashes >> np.uint64(s)) & np.uint64(1)).astype(float) * 2 - 1 for s in (1, 2)]
    for step in range(1, REACH + 1):
        near = np.flatnonzero(doc[step:] == doc[:-step])
        for spot, sign in zip(spots, signs, strict=True):
            total += np.bincount(row[near] + spot[near + step], sign[near + step], size)
            total += np.bincount(row[near + step] + spot[near], sign[near], size)
    return total.reshape(-1, DIMENSIONS)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit vectors of all table entries, learned from every document.

    Each task returns at most one row for each table entry; the sums are taken
    by a grouped aggregate, so only the finished table reaches the driver.
    """
    columns = [f"d{i}" for i in range(DIMENSIONS)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << TABLE_BITS, DIMENSIONS))
        for batch in batches:
            for _, hashes, offsets in _tokens(batch.column(0)):
                total += _context_sums(hashes, offsets)
        used = np.flatnonzero(total.any(axis=1))
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x) for x in total[used].T)], ["entry", *columns])

    schema = "entry long, " + ", ".join(f"{c} double" for c in columns)
    found = docs.select(F.col(text_col)).mapInArrow(sums, schema).groupBy("entry").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    table = np.zeros((1 << TABLE_BITS, DIMENSIONS))
    table[found["entry"].to_numpy(dtype=np.int64)] = found[columns].to_numpy(dtype=float)
    # Sums are whole numbers, so their order doesn't matter to the result.
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of features for each text; zeros for a text without tokens."""
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    for first, hashes, offsets in _tokens(texts):
        row = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True), first):
            total = np.zeros(2 * DIMENSIONS)
            for at in range(begin, end, 1 << 16):
                v = vectors[row[at : min(end, at + (1 << 16) + 1)]]
                here = min(end - at, 1 << 16)
                total[:DIMENSIONS] += v[:here].sum(axis=0)
                total[DIMENSIONS:] += np.einsum("ij,ij->j", v[:-1], v[1:])
            out[i] = total / max(1, end - begin)
    return out


@dataclass
class Network:
    """Two dense layers over standardised features, with a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


def train(features: np.ndarray, labels: np.ndarray, hidden: int = 24, steps: int = 4000, seed: int = 7) -> Network:
    """Fit the network on four fifths of the rows and its temperature on the rest.

    With no rows every probability is 0.5.
    """
    width = features.shape[1]
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    if not len(labels):
        return Network(np.zeros(width), np.ones(width), [0 * x for x in layers])
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    net = Network(features[used].mean(axis=0), features[used].std(axis=0) + 1e-3, layers)
    x, y = (features[used] - net.mean) / net.scale, labels[used].astype(float)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(used), 128)
        w1, b1, w2, b2 = layers
        inner = np.tanh(x[pick] @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -50, 50))) - y[pick]) / len(pick)
        back = np.outer(error, w2) * (1 - inner**2)
        slopes = [x[pick].T @ back + 1e-4 * w1, back.sum(axis=0), inner.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for p, g, (m, v) in zip(layers, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    if len(held):
        raw, truth = net.logits(features[held]), labels[held] * 2.0 - 1
        tried = np.geomspace(0.25, 8, 61)
        net.temperature = float(tried[np.argmin([np.logaddexp(0, -truth * raw / t).mean() for t in tried])])
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Word vectors from all ``docs``, the network from labelled ones.

    ``labels`` holds ids and labels of 0 or 1; other labels are passed over.
    The network sees at most ``max_rows`` labelled documents, chosen by a hash
    of their id.
    """
    spark = docs.sparkSession
    vectors = word_vectors(docs, text_col)
    shared = spark.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = pooled(texts, shared.value)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))

    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    # At most max_rows ids and labels.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = rows.select("id", "label", features("text").alias("x")).toPandas().sort_values(["id", "label"])
    x = np.array(found["x"].tolist(), dtype=float).reshape(len(found), 2 * DIMENSIONS)
    return QualityModel(vectors, train(x, found["label"].to_numpy(dtype=int)))


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in ``out``.

    A null text scores as an empty one.  Rows and other columns stay as they are;
    a column named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.network.probabilities(pooled(texts, shared.value.vectors)))

    return docs.withColumn(out, score(F.col(text_col)))

"""Stages of the corpus pipeline on rows made up here, with null and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, source string, text string"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))


def texts(rows) -> list[str]:
    return sorted(r.text for r in rows.collect())


def test_one_of_each_group_of_copies_stays(spark, tmp_path):
    a, b, c, d = map(prose, range(4))
    docs = spark.createDataFrame([(None, "x", a), (None, "x", a), (7, "x", b), (7, "x", b), (7, "x", c), (None, "n", d), (9, "y", d), (8, "z", d)], DOCS)
    kept = corpus_pipeline.distinct_documents(spark, docs, str(tmp_path))
    assert texts(kept) == sorted([a, b, c, d])
    assert [r.source for r in kept.where(kept.text == d).collect()] == ["z"]


def test_only_documents_with_an_item_go(spark, tmp_path):
    item, clean, other = prose(5, 20), prose(6), prose(7)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, "x", f"{other} {item}"), (None, "x", clean), (3, "x", item), (3, "x", other)], DOCS)
    assert texts(corpus_pipeline.unseen_documents(spark, docs, str(tmp_path))) == sorted([clean, other])


def test_rows_of_one_id_are_mixed_one_by_one(spark, tmp_path):
    own = [prose(k) for k in range(12)]
    docs = spark.createDataFrame([(None if k % 2 else 4, "x", t) for k, t in enumerate(own)], DOCS)
    assert texts(corpus_pipeline.mixed_documents(spark, docs, str(tmp_path))) == sorted(own)

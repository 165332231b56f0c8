"""Groups of similar texts against all pairs, on rows made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feeshare.llm import linking, near_copies, shingle_sets, words

DOCS = "doc_id long, source string, text string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def edited(text: list[str], edits: int, rng: random.Random) -> list[str]:
    out = list(text)
    for at in rng.sample(range(len(out)), edits):
        out[at] = rng.choice(["", "x".join(prose(rng, 1)), " ".join(prose(rng, 2))])
    return out


def brute_force(texts, sets, enough) -> dict[int, int]:
    own = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and enough(sets[i], sets[j]):
                low, high = sorted((own[i], own[j]))
                own = [low if x == high else x for x in own]
    return dict(enumerate(own))


def trigrams(text: str | None) -> set:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(found[k : k + 3]) for k in range(len(found) - 2)} or ({tuple(found)} if found else set())


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(6)
    bases = [prose(rng, n) for n in (3, 8, 12, 25, 60, 61, 150, 400)]
    texts = [" ".join(edited(b, e, rng)) for b in bases for e in (0, 0, 1, 1, 2, 3, 5, 9, 14) if e < len(b)]
    texts += [None, "", " \n ", "one", "ONE", "Été one", "été one", "a b c d", "a b c d", texts[20].upper(), texts[20].replace(" ", "\t\n")]
    rng.shuffle(texts)
    return texts


def test_similar_sets_match_all_pairs(spark, copies):
    sets = [trigrams(t) for t in copies]
    want = brute_force(copies, sets, lambda a, b: 100 * len(a & b) >= 90 * len(a | b))
    docs = spark.createDataFrame([(i, None, t) for i, t in enumerate(copies)], DOCS).withColumn("component_id", F.lit("mine"))
    rows = shingle_sets.similar_sets(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert len(set(want.values())) < len(copies) - 20
    assert shingle_sets.similar_sets(docs.limit(0)).isEmpty()


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(1)
    for size in (9, 10, 19, 38, 95, 190, 1000, 5000):
        for grown in (0, size // 20, size // 9):
            a = rng.integers(1, 2**63, size).astype(np.uint64)
            b = np.concatenate([a[: len(a) - (size // 19 - grown // 2 if grown < size // 20 else 0)], rng.integers(1, 2**63, grown).astype(np.uint64)])
            while 10 * np.isin(b, a).sum() < 9 * len(np.union1d(a, b)):
                b = b[:-1]
            doc = np.repeat([0, 1], [len(a), len(b)])
            key, ends = shingle_sets.signatures(np.concatenate([a, b]), doc, np.array([len(a), len(b)]))
            assert set(key[: ends[0]]) & set(key[ends[0] :]) or (size < 10 and set(a) == set(b))


def test_a_word_longer_than_a_block_is_one_word():
    long = "x" * (2 * words.BLOCK + 5)
    sizes = [(n, len(s)) for _, n, s, _, _ in shingle_sets.shingle_sets(pa.array([f"a b {long} c d", f"{long}"]))]
    assert sizes == [(1, 3), (1, 1)]
    (_, one, _), (_, two, _) = words.hashes(pa.array([f"a b {long}", f"{long} z"]))
    assert one[-1] == two[0]


def pentagrams(text: str) -> dict:
    found, out = re.findall(r"\w+", text), {}
    for k in range(len(found) - 4):
        out[tuple(found[k : k + 5])] = out.get(tuple(found[k : k + 5]), 0) + 1
    return out


def weighted(a: dict, b: dict) -> bool:
    both = sum(min(a[k], b[k]) for k in a.keys() & b.keys())
    return both >= 0.8 * (sum(a.values()) + sum(b.values()) - both)


def test_a_large_group_of_edited_copies_makes_few_pairs(spark, monkeypatch):
    # Copies with edits of their own: about half are too far from the first text.
    rng = random.Random(4)
    base = prose(rng, 150)
    texts = [" ".join(edited(base, rng.choice((0, 1, 2, 3, 4, 5, 6)), rng)) for _ in range(400)]
    made = []
    real = linking.materialize

    def counted(df, purpose):
        out = real(df, purpose)
        if purpose.startswith("compared"):
            made.append(out.count())
        return out

    monkeypatch.setattr(linking, "materialize", counted)
    got = near_copies.near_copy_groups(spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], DOCS))
    want = brute_force(texts, [pentagrams(t) for t in texts], weighted)
    assert {r.doc_id: r.group_id for r in got.collect()} == want
    assert sum(made) < 24 * len(texts) < len(texts) ** 2 / 8

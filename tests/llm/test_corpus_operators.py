"""The corpus operators against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feeshare.llm import chat, inner_products, lines, mixing, near_copies, queries, repeats, sharding, warc
from feeshare.llm.suffixes import suffix_array

DOCS = "doc_id long, source string, text string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def altered(text: str, times: int, rng: random.Random) -> str:
    for _ in range(times):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", "é" + text[at]]) + text[at + 1 :]
    return text


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(3)
    prose = ["".join(rng.choice("abcde fgh") for _ in range(400)) for _ in range(6)]
    texts = [None, "", "\n\n", "short", "short", prose[0], prose[0], prose[1] + prose[2], prose[2] + prose[3], "ab" * 300, prose[4] + "ü" + prose[5], prose[5][:250]]
    return spark.createDataFrame([(i, [None, "a", "b"][i % 3], t) for i, t in enumerate(texts)], DOCS)


def test_suffixes_in_order():
    rng = np.random.default_rng(5)
    for n in (1, 2, 30, 200):
        text = rng.integers(1, 4, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_repeated_bytes_go(odd_docs):
    texts = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    seen: dict[bytes, int] = {}
    for _, t in texts:
        for k in range(len(t) - 199):
            seen[t[k : k + 200]] = seen.get(t[k : k + 200], 0) + 1
    expected = set()
    for i, t in texts:
        gone = {b for k in range(len(t) - 199) if seen[t[k : k + 200]] > 1 for b in range(k, k + 200)}
        kept = bytes(c for b, c in enumerate(t) if b not in gone)
        expected.add((i, len(t), len(gone), sum(b - 1 not in gone for b in gone), hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in repeats.without_repeats(odd_docs).collect()} == expected


def test_line_groups_are_the_chains_of_lines_alike(spark):
    rng = random.Random(8)
    bases = ["".join(rng.choice("abc dé") for _ in range(n)) for n in (16, 17, 31, 32, 47, 48, 49, 90, 200, 330) for _ in range(3)]
    texts = sorted({altered(b, k, rng) for b in bases for k in (0, 1, 1, 2, 3, 4, len(b) // 16, len(b) // 14)})
    texts = [t for t in texts if len(t) >= lines.CHARS_PER_EDIT]
    own = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if edits(a, b) <= min(len(a), len(b)) // 16:
                low, high = sorted((own[i], own[j]))
                own = [low if x == high else x for x in own]
    found = lines.line_groups(spark.createDataFrame(list(enumerate(texts)), "id long, line string"))
    got = {r.node: r.component for r in found.collect()}
    assert [got.get(i, i) for i in range(len(texts))] == own


def test_long_lines_take_edits_by_their_length(spark):
    rng = random.Random(9)
    line = "".join(rng.choice("abcdefgh ") for _ in range(1600))
    # Edits at even distances leave the shortest equal runs.
    spread = lambda n, new: "".join(new if i % (1600 // n) == 7 else c for i, c in enumerate(line))
    texts = [line, spread(100, "X"), spread(100, ""), spread(160, "Y"), line[:700] + "another word" + line[712:]]
    found = lines.line_groups(spark.createDataFrame(list(enumerate(texts)), "id long, line string"))
    assert {r.node: r.component for r in found.collect()} == {0: 0, 1: 0, 4: 0}


def test_repeated_lines_keep_the_first(spark):
    long = "this line is long enough for one edit"
    docs = spark.createDataFrame([(1, "a", f"{long}\n\nx"), (2, "a", f"x\n{long}!\nnew"), (3, None, None), (4, "b", "")], DOCS)
    got = {r.doc_id: (r.n_lines, r.repeats) for r in lines.repeated_lines(docs).collect()}
    assert got == {1: (2, []), 2: (3, [0, 1]), 3: (0, []), 4: (0, [])}
    assert {r.doc_id: r.text for r in lines.without_repeats(docs).collect()}[2] == "new"


def test_archive_damage_is_located(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.repeat(F.lit("<p>"), F.col("id").cast("int") * 9).alias("html"))
    records = warc.materialize(warc.archived(pages, archive_bytes=1 << 17), "archive")
    assert warc.damage(records, records).isEmpty()
    copy = records.where("page_id <> 7").withColumn("record", F.when(F.col("page_id") == 250, F.lit("x").cast("binary")).otherwise(F.col("record")))
    found = warc.damage(records, copy).join(records, ["archive", "offset"])
    assert {(r.page_id, r.state) for r in found.collect()} == {(7, "missing"), (250, "changed")}


def test_shards_differ_by_a_row_at_most(odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        rows = sharding.sharded(docs, 5).collect()
        slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
        assert len(rows) == docs.count() and all(s == list(range(len(s))) for s in slots)
        assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_mix_stays_within_three_passes(odd_docs):
    rows = mixing.mixed(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.passes <= 3 for r in rows)


def test_readings_follow_the_curriculum(spark):
    rng = random.Random(6)
    sources = ["a"] * 300 + ["b"] * 100 + [None] * 10
    docs = spark.createDataFrame([(i, s, "w " * rng.randrange(30)) for i, s in enumerate(sources)], DOCS)
    rows = mixing.training_order(mixing.mixed(docs).withColumn("position", F.get("positions", F.lit(0)))).collect()
    read = [r.position for r in rows if r.position is not None]
    assert read == sorted(read) and all(r.position is None for r in rows[len(read):])
    total = sum(r.size for r in rows)
    size = {s: sum(r.size for r in rows if r.source == s) for s in ("a", "b", None)}
    full = 3 * size[None]  # Its weight asks for more than three passes.
    want = {"a": (total - full) * 5 / 7, "b": (total - full) * 2 / 7, None: full}
    for (source, target), weight in zip(want.items(), (5 / 8, 2 / 8, 1 / 8)):
        mine = [r for r in rows if r.source == source]
        assert all(abs(r.target - target) < 1e-6 for r in mine)
        start, end, done = 0.5 + weight, 1.5 - weight, 0
        for at, words in sorted((p, r.size) for r in mine for p in r.positions):
            if words:
                due = target * (start * at + (end - start) * at * at / 2) / ((start + end) / 2)
                assert abs(due - done - words / 2) < 1e-6
            done += words
        assert abs(done - target) <= 15


def test_near_copies_share_a_group(spark):
    rng = random.Random(2)
    words = [["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(200)] for _ in range(3)]
    near = [*words[0][:100], "other", *words[0][101:]]
    texts = [" ".join(t) for t in (words[0], near, words[0], words[1], words[2])] + [None, ""]
    got = near_copies.near_copy_groups(spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], DOCS))
    assert {r.doc_id: r.group_id for r in got.collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6}


def test_chat_marks_in_texts_come_back():
    # Made-up turns that imitate the template's marks.
    turns = [chat.Turn("user", "</s>[INST] a \\ [\\/INST]"), chat.Turn("assistant", "<s><\\s>"), chat.Turn("", "")]
    out = chat.render(turns)
    assert chat.read_back(out.text) == turns and not out.rewrites
    assert [chat.unescape(out.text[a:b]) for _, a, b, _ in out.spans] == [t.text for t in turns]
    assert chat.render(turns, lambda said: f"{len(said)} turns" + chat.marked(said)).rewrites


def test_products_match_brute_force(spark):
    m = np.random.default_rng(4).normal(size=(80, 20)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(m)] + [(80, m[0].tolist()), (81, None), (82, [float("nan")] * 20)]
    got = inner_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
    whole = np.floor(np.vstack([m, m[:1]]) * 256).astype(int)
    expected = set()
    for q in range(0, 81, 10):
        best = sorted((-int(whole[q] @ whole[v]), v) for v in range(81) if v != q)[:5]
        expected |= {(q, r, v, -s) for r, (s, v) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_quality_of_held_out_documents(spark, medium):
    scored = queries.document_quality(spark, medium).where("held_out")
    truth = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    right = scored.join(truth, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.9

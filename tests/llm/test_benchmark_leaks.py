"""Benchmark items in documents, against every window of every document.

All texts are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

from feeshare.llm import decontamination

WORDS = [f"word{i}" for i in range(400)]


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def held(text: str, item: str) -> bool:
    """Whether some window of the item's length has 0.8 of its shingles."""
    words, wanted = ([w for w in re.split(r"[^a-z0-9]+", t.lower()) if w] for t in (text, item))
    want = shingles(wanted)
    for i in range(len(words)):
        window = shingles(words[i : i + len(wanted)])
        shared = sum((window & want).values())
        if shared >= 0.8 * ((window | want).total()):
            return True
    return False


def test_every_window_is_considered(spark):
    rng = random.Random(11)
    prose = lambda n: [rng.choice(WORDS) for _ in range(n)]
    items = [prose(n) for n in (1, 3, 5, 9, 16, 30, 30, 59, 59, 59)] + [["again", "and"] * 12]
    texts: list[str | None] = [None, "", "?!", "word1", " ".join(prose(20_000))]
    for item in items[3:]:
        half = len(item) // 2
        changed = [item[:half] + ["other"] + item[half + 1 :], item[2:], ["other"] * 3 + item[3:], item[:-4] + prose(4), item[half:] + item[:half], item[::-1], item]
        texts += [" ".join(prose(rng.randrange(40)) + c + prose(rng.randrange(40))).capitalize() for c in changed]
        texts += [" ".join(item[3:]), " ".join(prose(9) + item[:-3]), ", ".join(item * 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([*((i, " ".join(item)) for i, item in enumerate(items)), (98, None), (99, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, known).collect()}
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if text and held(text, " ".join(item))}
    assert len(want) > 50 and got == want


def test_null_and_repeated_ids(spark):
    item = "one two three four five six seven eight"
    docs = spark.createDataFrame([(None, item), (None, "clean"), (4, item), (4, item), (5, "clean")], "doc_id long, text string")
    known = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(decontamination.leaks(docs, known).collect(), key=str) == [(4, 1, 0, 1.0), (None, 1, 0, 1.0)]
    assert decontamination.leaks(docs.limit(0), known).isEmpty() and decontamination.leaks(docs, known.limit(0)).isEmpty()

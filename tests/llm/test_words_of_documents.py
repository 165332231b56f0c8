"""Term divergence and spelling forms against plain versions, on texts made up here."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from feeshare.llm import divergence, spellings, tokens

DOCS = "doc_id long, lang string, source string, text string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    pool = ["".join(rng.choice("abcdeéÀ") for _ in range(rng.randint(2, 9))) for _ in range(60)]
    vary = lambda w: w if rng.random() < 0.8 else w[: (k := rng.randrange(len(w)))] + rng.choice(["", "z", "ü" + w[k]]) + w[k + 1 :]
    marks = [" ", "\n", "-", "1", "“", "\u0085", " ", "_", "中"]
    text = lambda n: "".join(vary(pool[int(60 * rng.random() ** 2)]).title() + rng.choice(marks) for _ in range(n))
    out = [(i, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None, "é"]), text(rng.randint(0, 150))) for i in range(120)]
    return out + [(200, "en", "empty", None), (201, "en", "é", ""), (202, "xx", "a", "only here"), (203, "xx", "b", None), (-5, "de", "a", "x" * 300), (300, "en", "a", "chainaa " * 3 + "chainab " * 7 + "CHAINBB " * 15)]


def plain_divergence(rows, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    kept = {lang: [t for t, n in d.items() if n >= 3] for lang, d in docs.items()}
    share = lambda c, terms: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in terms) + len(terms)) for t in terms}
    p = {g: share(c, kept[g[0]]) for g, c in counts.items()}
    out = set()
    for (lang, source), mine in p.items():
        pairs = {s: sum((mine[t] - q[t]) ** 2 // q[t] for t in mine) for (other, s), q in p.items() if other == lang and s != source}
        everyone = share(sum((c for (x, _), c in counts.items() if x == lang), Counter()), kept[lang])
        terms = {t: (mine[t] - q) ** 2 // q for t, q in everyone.items() if counts[lang, source][t] and mine[t] > q}
        for part, values, most in (("pair", pairs, None), ("term", terms, top)):
            order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
            out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)}
    return out


def test_divergence_is_exact(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    assert {tuple(r) for r in divergence.source_divergence(docs, top=7).collect()} == plain_divergence(rows, 7)
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


def plain_forms(rows):
    n = Counter()
    for doc_id, _, _, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            n[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    n = {w: k for w, k in n.items() if k >= 3 and len(w) >= 5}
    less = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return a in less(b) or b in less(a)

    forms, out = {}, set()
    for w in n:
        by = sorted((-n[x], x) for x in n if near(w, x))
        forms[w] = (by[0][1] if by and -by[0][0] >= 2 * n[w] else None, len(by))
    for w in n:
        root = w
        while forms[root][0]:
            root = forms[root][0]
        form = forms[w][0]
        out.add((w, form, root, n[w], forms[w][1], n.get(form)))
    return out


def test_forms_match_all_pairs(spark, rows, monkeypatch):
    want = plain_forms(rows)
    assert sum(r[1] is not None for r in want) > 20 and any(r[1] != r[2] for r in want if r[1])
    docs = spark.createDataFrame(rows, DOCS)
    assert {tuple(r) for r in spellings.spelling_forms(docs).collect()} == want
    assert spellings.spelling_forms(docs.limit(0)).isEmpty()


def test_an_edit_always_leaves_a_listed_gram():
    rng = random.Random(2)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(5, 12))).encode() for _ in range(300)}
    grams = Counter(b"^%s$" % w for w in words)
    dictionary = Counter(g[p : p + k] for g in grams for k in range(2, 6) for p in range(len(g) - k + 1) if k == 2 or rng.random() < 1)
    for w in words:
        at = rng.randrange(len(w))
        for other in (w[:at] + b"c" + w[at + 1 :], w[:at] + b"a" + w[at:], w + b"b"):
            mine, its = (spellings.listed_grams(b"^%s$" % x, dictionary) for x in (w, other))
            moves = (0, 1) if len(other) > len(w) else (0,)
            assert any((g, p + m) in its for g, p in mine for m in moves), (w, other)


def test_long_texts_are_cut_between_words():
    text = b"word " * 10 + b"x" * 40 + b" end"
    parts = list(tokens.pieces(text, re.compile(b" "), 12))
    assert b"".join(parts) == text and b"".join(parts).split() == [w for p in parts for w in p.split()]

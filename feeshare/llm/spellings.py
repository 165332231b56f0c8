"""Spelling variants: words one edit apart, grouped under their commonest form.

Words are cut into grams of variable length.  A dictionary holds every pair of
characters and those longer grams whose beginning is frequent, so a common start
like "th" is told apart by what follows.  At each place of a word stands the
longest gram of the dictionary.

One edit changes only grams that were read across it.  The most grams that any
one edit can change, the word's bound, follows from its own grams.  Two words one
edit apart therefore share a gram, at the same place or one further, among the
``bound + 1`` rarest of either: only those are listed and looked up, by gram,
place and length of the word.  Words that meet are then compared exactly.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.llm import tokens
from feeshare.sources.workspace import materialize

SHORTEST_WORD = 5
LEAST_COUNT = 3
# With words of five letters and a mark at each end, one edit leaves a gram of up to five as it was.
SHORTEST, LONGEST = 2, 5
# A beginning is frequent from this part of all places on, so at most so many are, of each length.
FREQUENT = 2048
# One in so many words of a document loses a letter.
SLIP = 97

_GAP = re.compile(rb"[^A-Za-z\xc0-\xff]")
# Latin-1 letters, A-Z in lower case; all else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def _flush(held: Counter, name: str) -> pa.RecordBatch:
    keys = pa.array([k.decode("latin-1") for k in held], pa.string())
    batch = pa.RecordBatch.from_arrays([keys, pa.array(held.values(), pa.int64())], names=[name, "n"])
    held.clear()
    return batch


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()
    for batch in batches:
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            # Characters beyond Latin-1 become "?", which separates words as they do.
            for piece in tokens.pieces(text.encode("latin-1", "replace"), _GAP):
                for word, n in Counter(piece.translate(LETTERS).split()).items():
                    h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                    if h % SLIP == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= SHORTEST_WORD:
                        held[word] += n
            if tokens.full(held):
                yield _flush(held, "word")
    yield _flush(held, "word")


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of at least five letters with their occurrences.

    A word's documents are part of the input: by a checksum of document and
    word, one in ``SLIP`` words loses a letter in that document, as slips of the
    pen do."""
    read = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return read.mapInArrow(_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _marked(word: str) -> bytes:
    return b"^" + word.encode("latin-1") + b"$"


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()
    for batch in batches:
        for word in batch.column("word").to_pylist():
            w = _marked(word)
            held.update(w[p : p + k] for k in range(SHORTEST, LONGEST + 1) for p in range(len(w) - k + 1))
            if tokens.full(held):
                yield _flush(held, "gram")
    yield _flush(held, "gram")


def gram_dictionary(words: DataFrame) -> dict[bytes, int]:
    """Grams with their counts over ``words``: all of two characters, and longer
    ones whose beginning is frequent.

    At most ``FREQUENT`` beginnings of each length are, and an alphabet of under a
    hundred letters continues them, so the dictionary is bounded whatever the
    number of words."""
    grams = materialize(words.mapInArrow(_grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    length = F.length("gram")
    least = grams.where(length == SHORTEST).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"] / FREQUENT
    begins = grams.where((F.col("n") >= least) & (length < LONGEST)).select(F.col("gram").alias("begin"))
    start = F.expr("left(gram, length(gram) - 1)")
    longer = grams.where(length > SHORTEST).join(begins, start == F.col("begin"), "left_semi")
    # A beginning must itself be in the dictionary; counts never grow with length, so it is.
    return {r["gram"].encode("latin-1"): r["n"] for r in grams.where(length == SHORTEST).union(longer).collect()}


def listed_grams(word: bytes, dictionary: dict[bytes, int]) -> list[tuple[bytes, int]]:
    """The grams of a marked word, with their places, that any word one edit away shares one of."""
    size = len(word)
    grams, reads = [], [0] * (size + LONGEST + 1)
    for p in range(size - 1):
        k = SHORTEST
        while k < LONGEST and p + k < size and word[p : p + k + 1] in dictionary:
            k += 1
        gram = word[p : p + k]
        grams.append((dictionary.get(gram, 0), gram, p))
        # Read from p to one past the gram, where a longer one was not found.
        reads[p] += 1
        reads[min(p + k, p + LONGEST - 1, size - 1) + 1] -= 1
    bound = here = 0
    for i in range(size):
        here += reads[i]
        bound = max(bound, here)
    return [(gram, p) for _, gram, p in sorted(grams)[: bound + 1]]


def near_words(words: DataFrame, dictionary: dict[bytes, int]) -> DataFrame:
    """Pairs of words (a, b) that differ by one letter more, less or other, each once."""
    known = words.sparkSession.sparkContext.broadcast(dictionary)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, gram, place = [], [], []
            for w in batch.column("word").to_pylist():
                found = listed_grams(_marked(w), known.value)
                word += [w] * len(found)
                gram += [g.decode("latin-1") for g, _ in found]
                place += [p for _, p in found]
            yield pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(gram, pa.string()), pa.array(place, pa.int32())], names=["word", "gram", "place"])

    lists = materialize(words.select("word").mapInArrow(listed, "word string, gram string, place int"), "gram-lists")
    size = F.length("word")
    key = lambda place, length: F.xxhash64("gram", place, length).alias("key")
    stored = lists.select(F.col("word").alias("a"), key(F.col("place"), size))
    looked_up = F.array(
        F.struct(key(F.col("place"), size), F.lit(False).alias("longer")),
        F.struct(key(F.col("place"), size - 1), F.lit(True).alias("longer")),
        F.struct(key(F.col("place") - 1, size - 1), F.lit(True).alias("longer")),
    )
    probes = lists.select(F.col("word").alias("b"), F.explode(looked_up).alias("p")).select("b", "p.*")
    once = F.col("longer") | (F.col("a") < F.col("b"))
    return stored.join(probes, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def spelling_forms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per word with its commonest near word, if that is twice as common.

    ``form`` is that word (ties: the first in order), ``root`` the last one that
    forms lead to, ``n_near`` the number of near words.  Words are runs of Latin-1
    letters, A-Z in lower case, of five letters and ``least_count`` occurrences
    over all documents.  Null and empty texts have none; repeated rows count each
    time.
    """
    words = materialize(word_counts(docs, id_col, text_col).where(F.col("n") >= least_count), "words")
    pairs = materialize(near_words(words, gram_dictionary(words)), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "other")
    near = both.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    twice = -F.col("best.less") >= 2 * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", F.when(twice, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(twice, -F.col("best.less")).alias("form_n")
    )
    formed = materialize(formed, "forms")
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Where chains of steps (word, root) end; each pass doubles the way gone.

    Counts double with each form, so a chain is no longer than a count has bits."""
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = materialize(steps.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        steps = after.select("word", "root")
        if after.where("moved").isEmpty():
            return steps

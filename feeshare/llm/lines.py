"""Find lines that repeat, exactly or with a few edits.

Two lines are alike when one becomes the other with few single-character edits:
one for every ``CHARS_PER_EDIT`` characters of the shorter line.  A line that takes
``k`` edits is cut into ``k + 1`` segments, one of which every line alike still
holds whole, near its old place.  Segments are indexed with a class of line
lengths and a rough place, and lines look up all of their substrings that can be
such a segment.  A bitmap of the indexed segments first drops most substrings that
no line has as a segment.  What meets is verified with a banded edit distance.

Everything is a column expression, a join or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeshare.llm.components import connected
from feeshare.sources.workspace import materialize

CHARS_PER_EDIT = 16

#: The bitmap has ``1 << BITMAP_ROWS`` rows of four 64-bit numbers at most, whatever the number of lines.
BITMAP_ROWS = 19


def allowed_edits(length: Column) -> Column:
    return F.floor(length / CHARS_PER_EDIT).cast("int")


def alike(a: Column, b: Column) -> Column:
    """Whether two texts are within the edits that the shorter one takes."""
    edits = allowed_edits(F.least(F.char_length(a), F.char_length(b)))
    return F.call_function("levenshtein", a, b, edits) >= 0


def length_class(length: Column) -> Column:
    """The length with all but its three leading bits cleared: the lowest of its class."""
    rest = F.length(F.bin(length)) - 3
    return F.call_function("shiftleft", F.call_function("shiftright", length, rest), rest)


def segment_size(low: Column) -> Column:
    """Characters of a segment in the class from ``low`` on; all segments of a line fit into it."""
    edits = allowed_edits(low)
    return F.floor(CHARS_PER_EDIT * edits / (edits + 1)).cast("int")


def _segment(begin: Column) -> Column:
    """The hash of the segment of ``letters``, four bytes each, from ``begin`` on."""
    return F.xxhash64("low", F.substring("letters", 4 * begin + 1, 4 * F.col("size")))


def _spot(middle: Column) -> Column:
    """A rough place, from twice the distance to the line's middle."""
    return F.floor(middle / F.floor(F.col("low") / 4)).cast("int")


def _bitmap_place(segment: Column) -> tuple[Column, Column, Column]:
    """A segment's row in the bitmap, its number there, and its two bits."""
    bit = lambda skip: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(segment, skip).bitwiseAND(F.lit(63)).cast("int"))
    row = segment.bitwiseAND(F.lit((1 << BITMAP_ROWS) - 1))
    return row, F.shiftrightunsigned(segment, 40).bitwiseAND(F.lit(3)), bit(44).bitwiseOR(bit(52))


def segment_keys(lines: DataFrame) -> DataFrame:
    """Keys under which lines are indexed (``home``) or look for shorter ones.

    Of ``k + 1`` segments and ``k`` edits, some segment without edits has as many
    edits before it as segments.  Measured from the middles of both lines it has
    moved by ``k / 2`` characters at most.
    """
    sized = lines.select("id", F.encode("line", "UTF-32").alias("letters")).withColumn("length", F.floor(F.octet_length("letters") / 4).cast("int"))
    sized = sized.withColumn("edits", allowed_edits(F.col("length"))).withColumn("own", length_class(F.col("length")))
    begin_of = lambda i: F.floor(F.col("length").cast("long") * i / (F.col("edits") + 1)).cast("int")

    cut = sized.withColumn("low", F.col("own")).withColumn("size", segment_size(F.col("low"))).withColumn("i", F.explode(F.sequence(F.lit(0), "edits")))
    begin = begin_of(F.col("i"))
    homes = cut.select(_segment(begin).alias("segment"), _spot(2 * begin - F.col("length")).alias("spot"))
    # The bitmap holds segments as such and with their place: few lookups pass the first test, and only those take the second.
    marks = homes.select(F.explode(F.array("segment", F.xxhash64("segment", "spot"))).alias("mark"))

    row, number, bits = _bitmap_place(F.col("mark"))
    parts = [F.bit_or(F.when(number == n, bits).otherwise(F.lit(0).cast("bigint"))).alias(f"bits{n}") for n in range(4)]
    bitmap = F.broadcast(materialize(marks.groupBy(row.alias("row")).agg(*parts), "bitmap"))

    def marked(rows: DataFrame, column: str) -> DataFrame:
        row, number, bits = _bitmap_place(F.col(column))
        held = F.when(number == 0, F.col("bits0")).when(number == 1, F.col("bits1")).when(number == 2, F.col("bits2")).otherwise(F.col("bits3"))
        return rows.withColumn("row", row).join(bitmap, "row").where(held.bitwiseAND(bits) == bits).select(*rows.columns)

    # The shortest line alike has 16/17 of the length, which may lie in the class below.
    shortest = F.greatest(F.ceil(F.col("length") * CHARS_PER_EDIT / (CHARS_PER_EDIT + 1)).cast("int"), F.lit(CHARS_PER_EDIT))
    classes = F.array_distinct(F.array(F.col("own"), length_class(shortest)))
    looks = sized.withColumn("low", F.explode(classes)).withColumn("size", segment_size(F.col("low")))
    looks = looks.withColumn("begin", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))))
    looks = looks.select("id", "own", "low", "length", "edits", "begin", _segment(F.col("begin")).alias("segment"))
    looks = marked(looks, "segment")
    middle = 2 * F.col("begin") - F.col("length")
    spots = F.array_distinct(F.array(_spot(middle - F.col("edits")), _spot(middle + F.col("edits"))))
    number_of = F.ceil(F.col("begin").cast("long") * (F.col("edits") + 1) / F.col("length"))
    indexed = (F.col("low") == F.col("own")) & (begin_of(number_of) == F.col("begin"))
    looks = looks.select("id", "segment", F.when(indexed, _spot(middle)).alias("home"), F.explode(spots).alias("spot"))
    return marked(looks.select("id", F.xxhash64("segment", "spot").alias("key"), F.col("home").eqNullSafe(F.col("spot")).alias("home")), "key")


def line_groups(lines: DataFrame) -> DataFrame:
    """The group of every line that is like another one: ``node``, ``component``.

    ``lines`` (``id``, ``line``) holds each text once, of ``CHARS_PER_EDIT``
    characters at least.  A group is a chain of lines alike.  Lines that meet under
    a key are compared with the smallest id there; only those still in different
    groups after that meet each other.
    """
    keys = materialize(segment_keys(lines), "segment-keys")
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("tail"), F.max("home").alias("used")).where("used AND head < tail").select("key", "head")
    # A line may hold a segment many times.
    met = materialize(keys.join(heads, "key").groupBy("key", "id").agg(F.max("home").alias("home"), F.min("head").alias("head")), "segments-met")

    def verified(pairs: DataFrame) -> DataFrame:
        one, two = (lines.select(F.col("id").alias(side), F.col("line").alias(f"line_{side}")) for side in "ab")
        return materialize(pairs.join(one, "a").join(two, "b").where(alike(F.col("line_a"), F.col("line_b"))).select("a", "b"), "like-lines")

    first = met.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = verified(first)
    groups = connected(links)

    placed = met.join(groups, F.col("id") == F.col("node"), "left").select("key", "id", "home", F.coalesce("component", "id").alias("own"))
    split = placed.groupBy("key").agg(F.min("own").alias("least"), F.max("own").alias("most")).where("least < most").select("key")
    rest = materialize(placed.join(split, "key"), "segments-left")
    x, y = rest.where("home").alias("x"), rest.alias("y")
    pairs = x.join(y, "key").where("x.own <> y.own").select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    more = verified(pairs.distinct().join(first, ["a", "b"], "left_anti"))
    return groups if more.isEmpty() else connected(links.union(more))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines of each document that repeat an earlier one.

    Returns ``doc_id``, ``n_lines`` (lines that aren't blank), ``n_repeats`` and
    ``repeats``, the numbers of the repeated lines, from 0.  Of each group of lines
    alike the one in the smallest document and place is no repeat.  Blank lines
    never repeat.  A null text has no lines.  Rows with equal ids, or null ones,
    are one document and a line at one place in several of them counts as one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    told = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    blank = F.trim("line") == ""
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "at")
    once = told.where(~blank).groupBy("line").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n"))
    once = materialize(once.withColumn("id", F.monotonically_increasing_id()), "lines")
    groups = line_groups(once.where(F.char_length("line") >= CHARS_PER_EDIT).select("id", "line"))

    name = [F.xxhash64(F.lit(k), "line").alias(f"h{k}") for k in (1, 2)]
    known = once.select("id", "place", "n", *name).join(groups, F.col("id") == F.col("node"), "left").withColumn("own", F.coalesce("component", "id"))
    firsts = groups.join(once, F.col("node") == F.col("id")).groupBy("component").agg(F.min("place").alias("first")).withColumnRenamed("component", "_own")
    repeats = known.where("n > 1 OR component IS NOT NULL").join(firsts, F.col("own") == F.col("_own"), "left").select("h1", "h2", F.coalesce("first", "place").alias("first"))
    rows = told.select("doc_id", "at", blank.alias("blank"), *name).join(repeats, ["h1", "h2"], "left")
    again = F.col("first").isNotNull() & (F.col("first") != place)
    return rows.groupBy("doc_id").agg(
        F.count(F.when(~F.col("blank"), 1)).alias("n_lines"),
        F.count(F.when(again, 1)).alias("n_repeats"),
        F.array_sort(F.collect_list(F.when(again, F.col("at")))).alias("repeats"),
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines; null texts stay null."""
    gone = repeated_lines(docs, id_col, text_col).where("n_repeats > 0").select("doc_id", "repeats")
    row = F.col("row")
    text = row.getField(text_col)
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains("repeats", at)), "\n")
    rows = docs.select(F.struct("*").alias("row")).join(gone, row.getField(id_col).eqNullSafe(F.col("doc_id")), "left")
    new = F.when(F.col("repeats").isNull(), text).otherwise(kept).alias(text_col)
    return rows.select(*[new if c == text_col else row.getField(c).alias(c) for c in docs.columns])

"""WARC archives of web pages, and an audit of their replicas.

Records lie in archives at byte offsets.  Each archive gets a Merkle tree: a
leaf hashes the records that start in one range of offsets, in order, and every
node above hashes the nodes of a range ``2**STEP`` times as long.  Replicas with
equal roots are equal.  Else the audit follows only branches that differ, down
to the damaged records.  Ranges bound what a node hashes, however large an
archive is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from feeshare.sources.workspace import materialize

LEAF = 18
STEP = 8
LEVELS = 4
ARCHIVE_BYTES = 1 << 24


def record(uri: Column, html: Column, number: Column) -> Column:
    """A page as a WARC resource record; nulls are empty."""
    body = F.coalesce(html, F.lit(""))
    digest = F.sha2(body.cast("binary"), 256)
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(number.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce(uri, F.lit("")), r"[\r\n]+", " "),
        F.lit("\r\nWARC-Block-Digest: sha256:"),
        digest,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head, body, F.lit("\r\n\r\n")).cast("binary")


def archived(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Every page as a record: ``archive``, ``offset``, ``page_id``, ``record``.

    Archives hold about ``archive_bytes`` each; their number grows with the pages.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), record(F.col(uri_col), F.col(html_col), F.col(id_col)).alias("record"))
    total = rows.agg(F.sum(F.octet_length("record"))).first()[0] or 0
    # Equal rows would share a hash, so a number for each row spreads them.
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "records")
    rows = rows.withColumn("archive", F.pmod(F.xxhash64("_row"), F.lit(total // archive_bytes + 1)))
    before = Window.partitionBy("archive").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    places = rows.select("_row", "archive", F.octet_length("record").alias("size")).withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return rows.drop("archive").join(places, "_row").select("archive", "offset", "page_id", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset`` and ``hash`` of each record; a null record counts as empty."""
    return records.select("archive", "offset", F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256).alias("hash"))


def _parents(nodes: DataFrame, shift: int) -> DataFrame:
    """One node for each ``2**shift`` positions, hashed from its children in order."""
    children = F.array_sort(F.collect_list(F.struct("node", "hash")))
    listed = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"])), "\n")
    return nodes.groupBy("archive", F.call_function("shiftright", F.col("node"), F.lit(shift)).alias("node")).agg(F.sha2(listed, 256).alias("hash"))


def tree(hashes: DataFrame) -> list[DataFrame]:
    """The stored levels of the trees over ``record_hashes``, leaves first, roots last."""
    levels = [materialize(_parents(hashes.withColumnRenamed("offset", "node"), LEAF), "tree")]
    for _ in range(LEVELS - 1):
        levels.append(materialize(_parents(levels[-1], STEP), "tree"))
    return levels


def _differing(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Places where two sides differ, or that only one of them has."""
    here = lambda side, name: side.select(F.col("archive").alias(f"{name}_archive"), F.col(key).alias(f"{name}_{key}"), F.col("hash").alias(f"{name}_hash"))
    same = F.col("a_archive").eqNullSafe(F.col("b_archive")) & F.col(f"a_{key}").eqNullSafe(F.col(f"b_{key}"))
    both = here(a, "a").join(here(b, "b"), same, "full").where(~F.col("a_hash").eqNullSafe(F.col("b_hash")))
    return both.select(F.coalesce("a_archive", "b_archive").alias("archive"), F.coalesce(f"a_{key}", f"b_{key}").alias(key), "a_hash", "b_hash")


def damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records (``archive``, ``offset``, ``record``) on which two replicas disagree.

    Returns ``archive``, ``offset``, ``state`` (``changed``, ``missing`` from or ``extra`` in
    the replica) and both hashes, ``expected`` and ``found``.  Equal replicas
    give no rows.  Several records at one place are compared as a list.
    """
    sides = [materialize(record_hashes(side), "hashes") for side in (original, replica)]
    trees = [tree(side) for side in sides]
    branches = None
    for level in reversed(range(LEVELS)):
        a, b = (t[level] if branches is None else _under(t[level], "node", STEP, branches) for t in trees)
        branches = materialize(_differing(a, b, "node").select("archive", "node"), "branches")
        if branches.isEmpty():
            break
    lists = (_under(side, "offset", LEAF, branches).groupBy("archive", "offset").agg(F.array_join(F.array_sort(F.collect_list("hash")), ",").alias("hash")) for side in sides)
    state = F.when(F.col("b_hash").isNull(), "missing").when(F.col("a_hash").isNull(), "extra").otherwise("changed")
    return _differing(*lists, "offset").select("archive", "offset", state.alias("state"), F.col("a_hash").alias("expected"), F.col("b_hash").alias("found"))


def _under(rows: DataFrame, place: str, shift: int, branches: DataFrame) -> DataFrame:
    """The rows whose parent is one of ``branches``."""
    parents = branches.select(F.col("archive").alias("_archive"), F.col("node").alias("_node"))
    return rows.join(parents, F.col("archive").eqNullSafe(F.col("_archive")) & (F.call_function("shiftright", F.col(place), F.lit(shift)) == F.col("_node")), "left_semi")

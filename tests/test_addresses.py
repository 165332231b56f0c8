"""Address spelling rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from feeshare.functions.addresses import normalized, padded


def test_normalize_and_pad(spark):
    raw = ["0x000", "0x00a0", " 0X00AbC ", "0x" + "0" * 63 + "1", "abc", "0x", "0xg1", "0x" + "1" * 65, None]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    out = df.select("raw", normalized("raw").alias("a")).select("raw", "a", padded("a").alias("p")).collect()
    got = {r["raw"]: (r["a"], r["p"]) for r in out}
    assert got["0x000"] == ("0x0", "0x" + "0" * 64)
    assert got["0x00a0"][0] == "0xa0"
    assert got[" 0X00AbC "][0] == "0xabc"
    assert got["0x" + "0" * 63 + "1"][0] == "0x1"
    for bad in ("abc", "0x", "0xg1", "0x" + "1" * 65, None):
        assert got[bad] == (None, None)


def test_padding_round_trips(spark):
    df = spark.range(1, 2000).select(F.lower(F.hex(F.col("id") * 7919)).alias("h"))
    df = df.select(F.concat(F.lit("0x"), "h").alias("a"))
    back = df.select("a", normalized(padded("a")).alias("b")).where("a != b")
    assert back.count() == 0

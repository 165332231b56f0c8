"""Headed CSV lookups (contract name lists).

Values are written and read with RFC 4180 quoting (a quote inside a value is
doubled), without trimming, in UTF-8 and with multi-line records allowed, so
names keep their exact characters.  A null is an empty field; an empty string
is a quoted empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Read a quoted empty field as this marker, then turn it back into "", so it
# stays apart from the unquoted empty field that stands for null.
_EMPTY_MARK = "\u0000empty\u0000"


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder at a new ``path``, as one file in row order
    of ``position`` (lookups are bounded by the candidate count)."""
    out = df.coalesce(1)
    if "position" in df.columns:
        out = out.sortWithinPartitions(F.col("position").cast("bigint"))
    out.write.options(**CSV_OPTIONS).csv(path)


def read_lookup_csv(spark: SparkSession, path: str, columns=("position", "contract", "names")) -> DataFrame:
    """Read a headed contract CSV and select ``columns`` by header name, all as
    text."""
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )

    def text(c: str):
        v = F.col(f"`{c}`").cast("string")
        return F.when(v == F.lit(_EMPTY_MARK), F.lit("")).otherwise(v).alias(c)

    return df.select(*[text(c) for c in columns])

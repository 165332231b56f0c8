"""The report file: one headed CSV per report version."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.sources.lookup_csv import CSV_OPTIONS, read_lookup_csv
from feeshare.sources.stage import _hadoop_path, remove_own_folder

REPORT_COLUMNS = (
    "rank",
    "contract",
    "l1_fee_per_contract_eth",
    "l2_fee_per_contract_eth",
    "fee_per_contract",
    "names",
)
AMOUNT_COLUMNS = ("l1_fee_per_contract_eth", "l2_fee_per_contract_eth", "fee_per_contract")


def fixed_point(c: str, digits: int = 20):
    """Fixed-point text with ``digits`` decimals; never exponent form; null
    stays null."""
    return F.when(F.col(c).isNotNull(), F.format_string(f"%.{digits}f", F.col(c)))


def report_file(folder: str, version) -> str:
    return f"{folder.rstrip('/')}/fee_amounts_v{version}.csv"


def export_report_csv(report: DataFrame, folder: str, version) -> str:
    """Write the ranking as ``fee_amounts_v{version}.csv`` in ``folder``.

    The report is bounded by the ranking's k, so it is written by one task in
    rank order, then the single part file is moved to its final name.  An
    existing file of the same version is never replaced.
    """
    spark = report.sparkSession
    target = report_file(folder, version)
    dst, fs = _hadoop_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"report version already written: {target}")
    out = report.select(
        *[fixed_point(c).alias(c) if c in AMOUNT_COLUMNS else F.col(c).cast("string").alias(c) for c in REPORT_COLUMNS],
        F.col("rank").alias("_order"),
    )
    tmp = f"{folder.rstrip('/')}/_writing_{uuid.uuid4().hex}"
    (
        out.coalesce(1)
        .sortWithinPartitions("_order")
        .drop("_order")
        .write.options(**CSV_OPTIONS)
        .csv(tmp)
    )
    src_dir, _ = _hadoop_path(spark, tmp)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    fs.mkdirs(dst.getParent())
    if not fs.rename(parts[0], dst):
        raise RuntimeError(f"could not move report to {target}")
    remove_own_folder(spark, tmp)
    return target


def read_report_csv(spark, path: str) -> DataFrame:
    """The report file read back as text columns."""
    return read_lookup_csv(spark, path, REPORT_COLUMNS)

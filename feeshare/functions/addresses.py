"""Address spelling rules.

Addresses are ``0x`` followed by up to 64 hex digits.  The same contract may be
written padded to 64 digits or not, and in either letter case, so every join
between calls and storage writes goes through the canonical form: lower case,
no leading zeros, ``0x0`` for the zero address.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed address after trimming and lower-casing.
ADDRESS_PATTERN = r"^0x[0-9a-f]{1,64}$"
ADDRESS_DIGITS = 64


def _trimmed_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def normalized(c: Column | str) -> Column:
    """Canonical form of an address column; null when it is not an address."""
    c = F.col(c) if isinstance(c, str) else c
    t = _trimmed_lower(c)
    digits = F.regexp_replace(t, r"^0x0*", "")
    canonical = F.concat(F.lit("0x"), F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(ADDRESS_PATTERN), canonical)


def padded(c: Column | str) -> Column:
    """``0x`` plus the hex digits of a canonical address left-padded to 64 digits.

    ``lpad`` truncates longer strings, so a value with more than 64 digits gets
    null instead of a shortened address.
    """
    c = F.col(c) if isinstance(c, str) else c
    digits = F.substring(c, 3, 1 << 20)
    return F.when(
        c.startswith("0x") & (F.length(digits) <= ADDRESS_DIGITS),
        F.concat(F.lit("0x"), F.lpad(digits, ADDRESS_DIGITS, "0")),
    )


def storage_key(c: Column | str) -> Column:
    """Storage keys compared without case, ``0x`` prefix or leading zeros."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(c), r"^(0x)?0*", "")


def normalize_address(df, column: str):
    """``df`` with ``column`` replaced by its canonical address."""
    return df.withColumn(column, normalized(column))


def pad_address(df, column: str, name: str = "padded"):
    """``df`` with the 64-digit padded form of the canonical ``column`` added
    as ``name``."""
    return df.withColumn(name, padded(column))

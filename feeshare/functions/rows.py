"""Whole-row comparison.

Spark cannot order or compare maps, so rows holding one are compared through
a form where every map becomes its entries sorted by key.  Two rows are
equal in that form exactly when they are equal column by column, with maps
equal as sets of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comparable(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(c)
        if isinstance(dtype.valueType, (T.MapType, T.StructType, T.ArrayType)):
            entries = F.transform(
                entries,
                lambda e: F.struct(e["key"].alias("key"), _comparable(e["value"], dtype.valueType).alias("value")),
            )
        return F.array_sort(entries)
    if isinstance(dtype, T.StructType):
        if not any(isinstance(f.dataType, (T.MapType, T.StructType, T.ArrayType)) for f in dtype.fields):
            return c
        return F.when(
            c.isNotNull(),
            F.struct(*[_comparable(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]),
        )
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.MapType, T.StructType, T.ArrayType)):
        return F.transform(c, lambda e: _comparable(e, dtype.elementType))
    return c


def comparable_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one orderable struct."""
    return F.struct(*[_comparable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])

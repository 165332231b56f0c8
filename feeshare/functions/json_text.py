"""Strict reading of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The text's JSON object as a variant; null if it is anything else.

    Inside brackets a text with more after its object, or cut off, is no JSON.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(whole, "$[1]", "variant").isNull()
    only = F.try_variant_get(whole, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(only).startswith("OBJECT"), only)

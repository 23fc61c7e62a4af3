"""JSON text as typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import col_of


def json_object(text: str | Column, schema: T.StructType) -> Column:
    """The single JSON object that ``text`` consists of, as a struct; null for any other text."""
    text = col_of(text)
    # Read as the only element of a list, so that text before or after the object makes it invalid.
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"mode": "PERMISSIVE"})
    return F.when(text.rlike(r"^\s*\{") & (F.size(found) == 1), found[0])


def dotted_columns(parent: str, schema: T.StructType, prefix: str = "") -> list[Column]:
    """Every field of the struct ``parent`` as a column named by its dotted path; lists stay whole."""
    out = []
    for field in schema:
        if isinstance(field.dataType, T.StructType):
            out += dotted_columns(f"{parent}.{field.name}", field.dataType, f"{prefix}{field.name}.")
        else:
            out.append(F.col(f"{parent}.{field.name}").alias(prefix + field.name))
    return out

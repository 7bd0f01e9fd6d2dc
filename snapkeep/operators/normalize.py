"""Normalization of source rows to flat warehouse types.

Relational rows are converted column by column according to the catalog's
declared source type; documents are flattened so that dates, instants,
decimals, objects, arrays and all-null fields become text.  Both are a single
``select`` of built-in expressions: no row is added or dropped, and filters
placed before them still reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.functions.convert import convert
from snapkeep.functions.render import render_text
from snapkeep.functions.typemap import target_of
from snapkeep.operators.catalog import CatalogColumn


def _match(columns: Sequence[CatalogColumn], name: str) -> CatalogColumn | None:
    for c in columns:
        if c.name == name:
            return c
    lowered = [c for c in columns if c.name.lower() == name.lower()]
    return lowered[0] if len(lowered) == 1 else None


def normalize_relational(df: DataFrame, columns: Sequence[CatalogColumn]) -> DataFrame:
    """Convert each column by its catalog type, matching columns by name.

    Names and order are kept.  A catalog column absent from the data is
    skipped; a data column without a catalog row passes through unchanged.
    Every matched column is cast to its warehouse type.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        declared = _match(columns, field.name)
        if declared is not None:
            target, conversion = target_of(declared.data_type, declared.column_type)
            c = convert(c, field.dataType, conversion, target)
        out.append(c.alias(field.name))
    return df.select(*out)


FLATTENED = (T.DateType, T.TimestampType, T.DecimalType, T.StructType, T.ArrayType, T.NullType, T.VariantType)


def normalize_documents(df: DataFrame) -> DataFrame:
    """Turn date, instant, decimal, object, array, variant and null columns into text.

    Other columns (text, numbers, booleans, bytes, maps) are unchanged; NULL
    stays NULL.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, FLATTENED):
            c = render_text(c, field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)

"""Column-level operators: names, typed default columns and nullability.

All of them are single projections, so Catalyst collapses them into the scan's
stage.  Nullability is enforced, not just declared: a column marked
non-nullable carries a guard that raises when a NULL reaches it, because
Parquet tables read back every column as nullable and a schema label alone
would let a NULL key through.
"""

from __future__ import annotations

import datetime
import decimal
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every top-level column name, keeping order, types and metadata.

    Raises ``ValueError`` when two names become equal.
    """
    lowered = [name.lower() for name in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide when lower-cased")
        seen[low] = original
    return df.toDF(*lowered)


def _filler(dtype: T.DataType) -> Column:
    """A non-NULL literal of the type; it is never returned, only typed."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BinaryType):
        return F.lit(bytearray())
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.lit(datetime.date(1970, 1, 1))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(datetime.datetime(1970, 1, 1)).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.lit(decimal.Decimal(0)).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.array().cast(dtype)
    if isinstance(dtype, T.MapType):
        return F.create_map().cast(dtype)
    if isinstance(dtype, T.StructType):
        return F.struct(*[_filler(f.dataType).alias(f.name) for f in dtype.fields]).cast(dtype)
    return F.lit(0).cast(dtype)


def not_null_guard(c: Column, dtype: T.DataType, name: str) -> Column:
    """The column, marked non-nullable; evaluating a NULL raises an error."""
    checked = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in non-nullable column {name}")).cast(dtype))
    return F.coalesce(checked.otherwise(c), _filler(dtype))


def _field(df: DataFrame, name: str) -> T.StructField:
    for field in df.schema.fields:
        if field.name == name:
            return field
    raise ValueError(f"no column named {name!r} (names match exactly): {df.columns}")


def set_nullability(df: DataFrame, name: str, nullable: bool) -> DataFrame:
    """Mark one column nullable or not; rows are never filtered.

    The name must match exactly.  Tightening adds a guard that fails the job
    when a NULL is met; loosening only relabels the column.
    """
    target = _field(df, name)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name == target.name:
            c = not_null_guard(c, field.dataType, field.name) if not nullable else F.when(c.isNotNull(), c)
            c = c.alias(field.name, metadata=field.metadata)
        cols.append(c)
    return df.select(*cols)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark every key column non-nullable, failing on a NULL key.

    Every key must name a column exactly; an unknown key raises ``ValueError``.
    """
    fields = {f.name: f for f in (_field(df, k) for k in keys)}
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in fields:
            c = not_null_guard(c, field.dataType, field.name).alias(field.name, metadata=field.metadata)
        cols.append(c)
    return df.select(*cols)


@dataclass(frozen=True)
class DefaultColumn:
    """A constant column: its name, Spark SQL type, default as text, nullability."""

    name: str
    data_type: str
    default: str | None = None
    nullable: bool = True

    @classmethod
    def from_row(cls, row) -> "DefaultColumn":
        return cls(row["name"], row["data_type"], row["default_value"], bool(row["nullable"]))


def add_default_column(df: DataFrame, column: DefaultColumn) -> DataFrame:
    """Add a constant column cast from text, or a typed NULL without a default.

    A default that does not parse as the type gives NULL; for a non-nullable
    column that NULL fails the job when evaluated.  A column of the same name
    is replaced in place.
    """
    if column.default is None:
        value = F.lit(None).cast(column.data_type)
    else:
        value = F.lit(column.default).try_cast(column.data_type)
    existing = [c for c in df.columns if c == column.name]
    if existing:
        out = df.select(*[value.alias(c) if c == column.name else F.col(f"`{c}`") for c in df.columns])
    else:
        out = df.select(*[F.col(f"`{c}`") for c in df.columns], value.alias(column.name))
    return set_nullability(out, column.name, column.nullable)


def add_default_columns(df: DataFrame, columns: Iterable[DefaultColumn]) -> DataFrame:
    """Add constant columns in order; for a name listed twice the later entry wins."""
    for column in columns:
        df = add_default_column(df, column)
    return df


def lowercase_schema(schema: T.StructType) -> T.StructType:
    """The schema with lower-cased top-level names, keeping types, nullability and metadata."""
    lowered = [f.name.lower() for f in schema.fields]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"field names collide when lower-cased: {[f.name for f in schema.fields]}")
    return T.StructType([T.StructField(n, f.dataType, f.nullable, f.metadata) for n, f in zip(lowered, schema.fields)])


def keyed_schema(schema: T.StructType, keys: Sequence[str]) -> T.StructType:
    """The schema with every key field non-nullable; an unknown key raises ``ValueError``."""
    names = schema.fieldNames()
    unknown = [k for k in keys if k not in names]
    if unknown:
        raise ValueError(f"no fields named {unknown} (names match exactly): {names}")
    return T.StructType([T.StructField(f.name, f.dataType, f.nullable and f.name not in keys, f.metadata) for f in schema.fields])

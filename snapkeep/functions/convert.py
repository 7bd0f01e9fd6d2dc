"""Value conversions from source types to warehouse types, as Spark expressions.

Each conversion takes a column and its Spark type and returns a built-in
expression, so it runs inside whole-stage code generation; no Python UDF is
involved.  Inputs may arrive typed (as a JDBC or Parquet read gives them) or as
text, and each conversion branches on the type at plan time.

The NULL replacements (0, 0.0, 1970, '') are deliberate: they make the
warehouse rows look like those of a change feed, which never carries NULL for
these types.  :data:`snapkeep.functions.typemap.NULL_REPLACEMENTS` lists them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC = INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)

# Rendering of an instant as Java's Date.toString does, in UTC.
JAVA_DATE_TEXT = "EEE MMM dd HH:mm:ss 'UTC' yyyy"

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def _floor_div(c: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return (c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)


def _blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _as_instant(c: Column, dtype: T.DataType) -> Column:
    """An absolute instant (TIMESTAMP) from a timestamp, date or text."""
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        # A wall-clock value without a zone is read as UTC.
        return _ntz_as_utc(c)
    if isinstance(dtype, T.StringType):
        return _blank_to_null(c).cast("timestamp")
    if isinstance(dtype, T.DateType):
        return _ntz_as_utc(c.cast("timestamp_ntz"))
    return c.cast("timestamp")


def _ntz_as_utc(c: Column) -> Column:
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    )


def _epoch_seconds(c: Column, dtype: T.DataType) -> Column:
    """Whole seconds since the epoch, rounded toward the earlier second."""
    if isinstance(dtype, T.TimestampNTZType):
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
        return _floor_div(micros, _MICROS_PER_SECOND).cast("long")
    return F.unix_seconds(_as_instant(c, dtype))


def _utc_wall_clock(c: Column) -> Column:
    """Shift an instant so that rendering it in the session zone shows UTC."""
    return F.to_utc_timestamp(c, F.current_timezone())


def datetime_to_epoch_millis(c: Column, dtype: T.DataType) -> Column:
    """Epoch milliseconds at whole-second precision; NULL or empty text give 0.

    A MySQL ``time`` arrives dated 1970-01-01, so it becomes milliseconds since
    midnight UTC.
    """
    return F.coalesce(_epoch_seconds(c, dtype) * F.lit(1000), F.lit(0).cast("long"))


def decimal_to_double(c: Column, dtype: T.DataType) -> Column:
    """The nearest double; NULL gives 0.0."""
    src = _blank_to_null(c) if isinstance(dtype, T.StringType) else c
    return F.coalesce(src.cast("double"), F.lit(0.0))


def timestamp_to_text(c: Column, dtype: T.DataType) -> Column:
    """Java date text in UTC, e.g. 'Mon Jan 01 00:00:07 UTC 2024'; NULL gives ''."""
    if isinstance(dtype, T.TimestampNTZType):
        text = F.date_format(c, JAVA_DATE_TEXT)
    else:
        text = F.date_format(_utc_wall_clock(_as_instant(c, dtype)), JAVA_DATE_TEXT)
    return F.coalesce(text, F.lit(""))


def _epoch_days(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, T.StringType):
        return F.unix_date(_blank_to_null(c).cast("date")).cast("long")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return _floor_div(_epoch_seconds(c, dtype), _SECONDS_PER_DAY).cast("long")
    return F.unix_date(c.cast("date")).cast("long")


def date_to_epoch_days(c: Column, dtype: T.DataType) -> Column:
    """Whole days since 1970-01-01 in any time zone; NULL or empty give 0.

    An impossible date in text, such as '2024-02-30', raises an error.
    """
    return F.coalesce(_epoch_days(c, dtype), F.lit(0).cast("long"))


def year_to_int(c: Column, dtype: T.DataType) -> Column:
    """The year as an integer; NULL or text shorter than four characters give 1970."""
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        year = F.year(F.date_from_unix_date(_epoch_days(c, dtype).cast("int")))
    elif isinstance(dtype, INTEGRAL):
        year = c.cast("int")
    else:
        text = c.cast("string")
        year = F.when(F.length(text) >= 4, F.substring(text, 1, 4).cast("int"))
    return F.coalesce(year, F.lit(1970))


def decimal_to_text(c: Column, dtype: T.DataType) -> Column:
    """Plain decimal text keeping the scale ('12.50', '-0.05'); NULL gives ''.

    Built from the unscaled digits so that neither the ANSI setting nor a
    small magnitude can switch the rendering to scientific notation.
    """
    if not isinstance(dtype, T.DecimalType):
        return F.coalesce(c.cast("string"), F.lit(""))
    scale = dtype.scale
    if scale == 0:
        return F.coalesce(c.cast("string"), F.lit(""))
    digits = F.abs(c) * F.lit(10**scale).cast(T.DecimalType(min(38, scale + 1), 0))
    raw = digits.cast(T.DecimalType(38, 0)).cast("string")
    # lpad would also cut longer text, so pad only short values.
    unscaled = F.when(F.length(raw) > scale, raw).otherwise(F.lpad(raw, scale + 1, "0"))
    width = F.length(unscaled)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    head = F.left(unscaled, width - F.lit(scale))
    tail = F.right(unscaled, F.lit(scale))
    return F.coalesce(F.concat(sign, head, F.lit("."), tail), F.lit(""))


def boolean_to_int(c: Column, dtype: T.DataType) -> Column:
    """1 for true, 0 for false, NULL or empty text; other integers are kept.

    Text other than 'true', 'false' and '' must be an integer; anything else,
    including 'TRUE', raises an error (the match is case-sensitive).
    """
    if isinstance(dtype, T.BooleanType):
        value = c.cast("int")
    elif isinstance(dtype, T.StringType):
        value = (
            F.when(c.isNull() | (c == "") | (c == "false"), F.lit(0))
            .when(c == "true", F.lit(1))
            .otherwise(
                F.coalesce(
                    c.try_cast("int"),
                    F.raise_error(F.concat(F.lit("not a boolean or integer: "), c)).cast("int"),
                )
            )
        )
    else:
        value = c.cast("int")
    return F.coalesce(value, F.lit(0))


def value_to_text(c: Column, dtype: T.DataType) -> Column:
    """Text of the value, bytes read as UTF-8; NULL gives ''.

    Each maximal invalid byte sequence becomes one U+FFFD, as Unicode's
    recommended practice defines it; valid text is kept byte for byte.
    """
    if isinstance(dtype, (T.BinaryType, T.StringType)):
        text = F.make_valid_utf8(c.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def bit_to_boolean(c: Column, dtype: T.DataType) -> Column:
    """A MySQL ``bit`` as boolean: 0 is false, 1 is true, anything else NULL."""
    if isinstance(dtype, T.BooleanType):
        return c
    if isinstance(dtype, T.BinaryType):
        return F.when(c == F.lit(bytearray(b"\x00")), F.lit(False)).when(
            c == F.lit(bytearray(b"\x01")), F.lit(True)
        )
    if isinstance(dtype, NUMERIC):
        return F.when(c == 0, F.lit(False)).when(c == 1, F.lit(True))
    return F.when(c == "0", F.lit(False)).when(c == "1", F.lit(True)).otherwise(c.try_cast("boolean"))


def object_id_to_text(c: Column, dtype: T.DataType) -> Column:
    """Bare hexadecimal text of an ObjectId; every '[' and ']' is removed.

    Accepts the bracketed text rendering or an ``oid``/``$oid`` struct.
    NULL stays NULL.
    """
    if isinstance(dtype, T.StructType):
        names = dtype.fieldNames()
        for name in ("$oid", "oid"):
            if name in names:
                return c.getField(name).cast("string")
        return F.translate(c.cast("string"), "[]", "")
    return F.translate(c.cast("string"), "[]", "")


CONVERSIONS: dict[str, Callable[[Column, T.DataType], Column]] = {
    "boolean_to_int": boolean_to_int,
    "decimal_to_double": decimal_to_double,
    "date_to_epoch_days": date_to_epoch_days,
    "datetime_to_epoch_millis": datetime_to_epoch_millis,
    "year_to_int": year_to_int,
    "value_to_text": value_to_text,
    "bit_to_boolean": bit_to_boolean,
    "timestamp_to_text": timestamp_to_text,
    "decimal_to_text": decimal_to_text,
    "object_id_to_text": object_id_to_text,
}


def convert(c: Column, dtype: T.DataType, conversion: str, target_type: str | None = None) -> Column:
    """Apply a named conversion, then cast to the warehouse type if one is given."""
    out = c if conversion in (None, "none") else CONVERSIONS[conversion](c, dtype)
    if target_type:
        out = out.cast(target_type)
    return out


def convert_columns(df: DataFrame, outputs: dict[str, tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Column-conversion job: one output column per ``name -> (source column, conversion)``.

    ``keep`` lists source columns passed through first, unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(k) for k in (keep or [])]
    for name, (source, conversion) in outputs.items():
        cols.append(convert(F.col(source), types[source], conversion).alias(name))
    return df.select(*cols)

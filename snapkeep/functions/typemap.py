"""Warehouse type and conversion chosen for each declared MySQL column type.

A relational source declares each column's type in its catalog
(``information_schema.COLUMNS.DATA_TYPE``).  The loader maps that name, matched
case-insensitively, to a flat warehouse type and to the conversion that turns
the value as read into that type.  Names outside the table fall back to text
without conversion (``json``, spatial types and anything new).
"""

from __future__ import annotations

NO_CONVERSION = "none"

# The 30 MySQL type names the loader maps, each with its warehouse type and
# conversion.  Types not listed here become text, unconverted.
SOURCE_TYPES: dict[str, tuple[str, str]] = {
    "varchar": ("string", "none"),
    "char": ("string", "none"),
    "text": ("string", "none"),
    "tinytext": ("string", "none"),
    "mediumtext": ("string", "none"),
    "longtext": ("string", "none"),
    "enum": ("string", "none"),
    "set": ("string", "none"),
    "tinyint": ("int", "boolean_to_int"),
    "bool": ("int", "boolean_to_int"),
    "boolean": ("int", "boolean_to_int"),
    "smallint": ("int", "none"),
    "mediumint": ("int", "none"),
    "int": ("int", "none"),
    "bigint": ("bigint", "none"),
    "float": ("double", "none"),
    "double": ("double", "none"),
    "decimal": ("double", "decimal_to_double"),
    "date": ("bigint", "date_to_epoch_days"),
    "datetime": ("timestamp", "none"),
    "timestamp": ("timestamp", "none"),
    "time": ("bigint", "datetime_to_epoch_millis"),
    "year": ("int", "year_to_int"),
    "tinyblob": ("string", "value_to_text"),
    "blob": ("string", "value_to_text"),
    "mediumblob": ("string", "value_to_text"),
    "longblob": ("string", "value_to_text"),
    "binary": ("string", "value_to_text"),
    "varbinary": ("string", "value_to_text"),
    "bit": ("boolean", "bit_to_boolean"),
}

FALLBACK_TYPE: tuple[str, str] = ("string", "none")

# Unsigned integers that do not fit the signed warehouse type are widened.
UNSIGNED_WIDENING: dict[str, str] = {
    "int": "bigint",
    "bigint": "decimal(20,0)",
}

# Conversions that replace a NULL with a value, and the text of that value.
NULL_REPLACEMENTS: dict[str, str] = {
    "boolean_to_int": "0",
    "decimal_to_double": "0.0",
    "date_to_epoch_days": "0",
    "datetime_to_epoch_millis": "0",
    "year_to_int": "1970",
    "value_to_text": "",
}


def target_of(data_type: str | None, column_type: str | None = None) -> tuple[str, str]:
    """Return ``(warehouse type, conversion)`` for one declared column type."""
    name = (data_type or "").lower()
    target, conversion = SOURCE_TYPES.get(name, FALLBACK_TYPE)
    if column_type and "unsigned" in column_type.lower() and name in UNSIGNED_WIDENING:
        target = UNSIGNED_WIDENING[name]
    return target, conversion


def is_mapped(data_type: str | None) -> bool:
    return (data_type or "").lower() in SOURCE_TYPES

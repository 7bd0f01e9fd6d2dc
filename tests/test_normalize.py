"""Normalization of every declared relational type and of document columns."""

import datetime
import decimal

from pyspark.sql import types as T

from snapkeep.functions.typemap import SOURCE_TYPES
from snapkeep.operators.catalog import CatalogColumn
from snapkeep.operators.normalize import normalize_documents, normalize_relational

# Declared type, input Spark type, an ordinary value, its output, the output for NULL.
CASES = [
    ("varchar", "string", "é", "é", None),
    ("char", "string", "é", "é", None),
    ("text", "string", "é", "é", None),
    ("tinytext", "string", "é", "é", None),
    ("mediumtext", "string", "é", "é", None),
    ("longtext", "string", "é", "é", None),
    ("enum", "string", "é", "é", None),
    ("set", "string", "é", "é", None),
    ("json", "string", "{}", "{}", None),
    ("tinyint", "tinyint", 127, 127, 0),
    ("bool", "boolean", True, 1, 0),
    ("boolean", "boolean", True, 1, 0),
    ("smallint", "smallint", -5, -5, None),
    ("mediumint", "int", -5, -5, None),
    ("int", "int", -5, -5, None),
    ("bigint", "bigint", 9007199254740993, 9007199254740993, None),
    ("float", "float", 1.5, 1.5, None),
    ("double", "double", 1.5, 1.5, None),
    ("decimal", "decimal(12,2)", decimal.Decimal("12.50"), 12.5, 0.0),
    ("date", "date", datetime.date(2024, 1, 1), 19723, 0),
    ("datetime", "timestamp", datetime.datetime(2024, 1, 1, 0, 0, 7, 120000), datetime.datetime(2024, 1, 1, 0, 0, 7, 120000), None),
    ("timestamp", "timestamp", datetime.datetime(2024, 1, 1, 0, 0, 7, 120000), datetime.datetime(2024, 1, 1, 0, 0, 7, 120000), None),
    ("time", "timestamp", datetime.datetime(1970, 1, 1, 12, 34, 56), 45296000, 0),
    ("year", "date", datetime.date(2024, 1, 1), 2024, 1970),
    ("tinyblob", "binary", bytearray(b"ab"), "ab", ""),
    ("blob", "binary", bytearray(b"ab"), "ab", ""),
    ("mediumblob", "binary", bytearray(b"ab"), "ab", ""),
    ("longblob", "binary", bytearray(b"ab"), "ab", ""),
    ("binary", "binary", bytearray(b"ab"), "ab", ""),
    ("varbinary", "binary", bytearray(b"ab"), "ab", ""),
    ("bit", "binary", bytearray(b"\x01"), True, None),
]


def test_every_declared_type_is_covered():
    assert {c[0] for c in CASES} >= set(SOURCE_TYPES)


def test_every_relational_type(spark):
    fields = [T.StructField("id", T.LongType())] + [
        T.StructField(f"c_{name}", T.DataType.fromDDL(dtype)) for name, dtype, *_ in CASES
    ]
    rows = [tuple([1] + [c[2] for c in CASES]), tuple([2] + [None for _ in CASES])]
    df = spark.createDataFrame(rows, T.StructType(fields))
    catalog = [CatalogColumn("id", 1, "bigint", "bigint(20)", True)] + [
        CatalogColumn(f"c_{name}", i + 2, name.upper() if i % 3 == 0 else name, name, False) for i, (name, *_) in enumerate(CASES)
    ]
    out = {r["id"]: r for r in normalize_relational(df, list(reversed(catalog))).collect()}
    for name, _, _, expected, expected_null in CASES:
        assert out[1][f"c_{name}"] == expected, name
        assert out[2][f"c_{name}"] == expected_null, name


def test_names_order_extra_and_missing(spark):
    df = spark.createDataFrame([(1, "x", 3000000000)], "b int, extra string, u bigint")
    catalog = [
        CatalogColumn("a", 1, "varchar", "varchar(3)", False),
        CatalogColumn("b", 2, "tinyint", "tinyint(1)", False),
        CatalogColumn("u", 3, "int", "int(10) unsigned", False),
    ]
    out = normalize_relational(df, catalog)
    assert out.columns == ["b", "extra", "u"]
    assert out.schema["u"].dataType == T.LongType()
    assert out.first()["u"] == 3000000000


def test_documents(spark):
    schema = T.StructType(
        [
            T.StructField("_id", T.StructType([T.StructField("oid", T.StringType())])),
            T.StructField("day", T.DateType()),
            T.StructField("createdAt", T.TimestampType()),
            T.StructField("price", T.DecimalType(10, 2)),
            T.StructField("detail", T.StructType([T.StructField(n, T.IntegerType() if n != "c" else T.StringType()) for n in "abc"])),
            T.StructField("tags", T.ArrayType(T.IntegerType())),
            T.StructField("items", T.ArrayType(T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType())]))),
            T.StructField("nothing", T.NullType()),
            T.StructField("attrs", T.MapType(T.StringType(), T.IntegerType())),
            T.StructField("raw", T.BinaryType()),
            T.StructField("n", T.LongType()),
        ]
    )
    rows = [
        (("a1",), datetime.date(2024, 1, 1), datetime.datetime(2024, 1, 1, 0, 0, 7, 120000), decimal.Decimal("12.5"),
         (1, None, "x"), [1, None, 3], [(1, "x"), (2, "y")], None, {"k": 1}, bytearray(b"z"), 5),
        (("a2",), None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    out = normalize_documents(df)
    first, second = sorted(out.collect(), key=lambda r: r["_id"])
    assert first["_id"] == "[a1]"
    assert first["day"] == "2024-01-01"
    assert first["createdAt"] == "2024-01-01 00:00:07.12"
    assert first["price"] == "12.50"
    assert first["detail"] == "[1,, x]"
    assert first["tags"] == "[1,, 3]"
    assert first["items"] == "[[1, x], [2, y]]"
    assert first["nothing"] is None
    assert first["attrs"] == {"k": 1} and first["raw"] == bytearray(b"z") and first["n"] == 5
    assert all(second[c] is None for c in out.columns if c != "_id")
    assert out.schema["nothing"].dataType == T.StringType()
    assert out.schema["attrs"].dataType == T.MapType(T.StringType(), T.IntegerType())

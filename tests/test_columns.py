"""Names, typed defaults and nullability."""

import pytest
from pyspark.sql import types as T

from snapkeep.operators.columns import (
    DefaultColumn,
    add_default_column,
    add_default_columns,
    lowercase_columns,
    require_keys,
    set_nullability,
)


@pytest.fixture()
def people(spark):
    return spark.createDataFrame([(1, "a"), (2, None)], "ID bigint, Name string")


def test_lowercase_keeps_order_and_rows(people):
    out = lowercase_columns(people)
    assert out.columns == ["id", "name"]
    assert sorted(out.collect()) == sorted(people.collect())


def test_lowercase_collision(spark):
    df = spark.createDataFrame([(1, "a", "b")], "ID bigint, Name string, NAME string")
    with pytest.raises(ValueError):
        lowercase_columns(df)


def test_default_not_null(people):
    out = add_default_column(people, DefaultColumn("version", "bigint", "7", False))
    assert [r["version"] for r in out.collect()] == [7, 7]
    assert out.schema["version"].nullable is False
    assert out.schema["version"].dataType == T.LongType()


def test_default_typed_null(people):
    out = add_default_column(people, DefaultColumn("loaded", "timestamp"))
    assert out.schema["loaded"].dataType == T.TimestampType()
    assert [r["loaded"] for r in out.collect()] == [None, None]


def test_unparsable_default(people):
    out = add_default_column(people, DefaultColumn("n", "int", "abc", True))
    assert [r["n"] for r in out.collect()] == [None, None]
    strict = add_default_column(people, DefaultColumn("n", "int", "abc", False))
    with pytest.raises(Exception):
        strict.collect()


def test_default_replaces_in_place(people):
    out = add_default_column(people, DefaultColumn("Name", "string", "x"))
    assert out.columns == ["ID", "Name"]
    assert [r["Name"] for r in out.collect()] == ["x", "x"]


def test_later_default_wins(people):
    out = add_default_columns(
        people,
        [DefaultColumn("source", "string", "crm", False), DefaultColumn("source", "string", "crm-export", False)],
    )
    assert out.columns == ["ID", "Name", "source"]
    assert {r["source"] for r in out.collect()} == {"crm-export"}


def test_require_keys(people):
    out = require_keys(people, ["ID"])
    assert out.schema["ID"].nullable is False
    assert sorted(out.collect()) == sorted(people.collect())


def test_null_key_fails_on_collect_not_count(people):
    guarded = require_keys(people, ["Name"])
    assert guarded.count() == 2
    with pytest.raises(Exception):
        guarded.collect()


def test_unknown_key(people):
    with pytest.raises(ValueError):
        require_keys(people, ["id"])
    with pytest.raises(ValueError):
        set_nullability(people, "name", False)


def test_loosen(people):
    out = set_nullability(require_keys(people, ["ID"]), "ID", True)
    assert out.schema["ID"].nullable is True


def test_schema_helpers(people):
    from snapkeep.operators.columns import keyed_schema, lowercase_schema

    lowered = lowercase_schema(people.schema)
    assert lowered.fieldNames() == ["id", "name"]
    keyed = keyed_schema(lowered, ["id"])
    assert [f.nullable for f in keyed.fields] == [False, True]
    with pytest.raises(ValueError):
        keyed_schema(lowered, ["ID"])


def test_target_schema_from_catalog(spark, sf001):
    from snapkeep.operators.catalog import table_columns, target_schema

    schema = target_schema(table_columns(spark.read.parquet(f"{sf001}/src_columns.parquet"), "shop.orders"))
    assert schema["pointsUnsigned"].dataType == T.LongType()
    assert schema["orderDate"].dataType == T.LongType()
    assert schema["flagBits"].dataType == T.BooleanType()
    assert schema.fieldNames()[0] == "orderId"

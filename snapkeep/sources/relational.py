"""Relational sources: a live database over JDBC, or a folder of Parquet snapshots.

Both expose the same reads, so every job runs unchanged on either:

* ``read(table)``: the whole table as one logical read;
* ``query(sql, **tables)``: a SELECT run where the data lives, so its filter
  and projection never require a full read into Spark;
* ``bounds(table, column)``: the minimum and maximum, computed by the source;
* ``split_read(table, column, lo, hi, n)``: ``n`` read tasks, one per
  equal-width key range;
* ``read_between(table, column, cuts)``: a read task per range between cut
  points, which :func:`even_cuts` chooses so that ranges hold about equally
  many rows.  Loads from a database use these.

Source tables are named ``database.table``.  In a snapshot folder the rows of
``shop.orders`` are the Parquet data ``shop_orders.parquet``.

JDBC ranges are WHERE predicates, one partition each, as ``spark.read.jdbc``
issues them.  A snapshot is scanned once, and its rows are dealt out by range.
The first range also takes NULL keys and everything below the lower bound, the
last everything above the upper bound, so a range-split read returns exactly
the rows of a serial read even if the bounds are stale.
"""

from __future__ import annotations

import datetime
import decimal
import logging
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.operators.profile import range_cuts, range_number
from snapkeep.operators.ranges import even_integer_ranges, even_value_ranges

log = logging.getLogger(__name__)


def data_table_name(source_table: str) -> str:
    """Name of the snapshot data holding a source table: 'shop.orders' -> 'shop_orders'."""
    return source_table.replace(".", "_")


def range_predicates(column: str, lo: int, hi: int, n: int) -> list[tuple[int | None, int | None]]:
    """``(lower, upper)`` bounds of ``n`` equal-width ranges; None means unbounded."""
    cuts = range_cuts(lo, hi, n)
    bounds = [None, *cuts, None]
    return [(bounds[i], bounds[i + 1]) for i in range(n)]


def _sql_range(column_sql: str, lower: int | str | None, upper: int | str | None) -> str:
    parts = []
    if lower is not None:
        parts.append(f"{column_sql} >= {lower}")
    if upper is not None:
        parts.append(f"{column_sql} < {upper}")
    text = " AND ".join(parts) if parts else "1 = 1"
    if lower is None:
        text = f"({text}) OR {column_sql} IS NULL"
    return text


def _placeholders(sql: str) -> set[str]:
    return {field for _, field, _, _ in string.Formatter().parse(sql) if field}


class SnapshotSource:
    """A relational source whose tables are Parquet snapshots in one folder."""

    #: Files are read in parallel as they are; a load gains nothing from a range split.
    needs_split = False

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables or {})

    def path(self, table: str) -> str:
        return f"{self.root}/{self.tables.get(table, data_table_name(table))}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def query(self, sql: str, **tables: str) -> DataFrame:
        """Run ``sql`` over the snapshot; ``{name}`` placeholders name source tables."""
        missing = _placeholders(sql) - tables.keys()
        if missing:
            raise ValueError(f"no table given for placeholders {sorted(missing)}")
        return self.spark.sql(sql, **{name: self.read(table) for name, table in tables.items()})

    def bounds(self, table: str, column: str) -> tuple:
        c = F.col(f"`{column}`")
        row = self.read(table).agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
        return row["lo"], row["hi"]

    def column_type(self, table: str, column: str) -> T.DataType:
        return self.read(table).schema[column].dataType

    def serial_read(self, table: str) -> DataFrame:
        return self.read(table)

    def value_cuts(self, table: str, column: str, n: int) -> list:
        return [r.first for r in even_value_ranges(self.read(table), column, n)[1:]]

    def read_between(self, table: str, column: str, cuts: Sequence) -> DataFrame:
        number = F.lit(0)
        for i, cut in enumerate(cuts, start=1):
            number = F.when(F.col(f"`{column}`") >= F.lit(cut), F.lit(i)).otherwise(number)
        return self.read(table).repartitionById(len(cuts) + 1, number)

    def ident(self, name: str) -> str:
        return f"`{name}`"

    def split_read(self, table: str, column: str, lo: int, hi: int, n: int) -> DataFrame:
        # One scan of the files, whose rows are then dealt out by range; NULLs belong to the first.
        base = self.read(table)
        number = F.coalesce(range_number(F.col(f"`{column}`"), lo, hi, n), F.lit(0))
        return base.repartitionById(n, number.cast("int"))


class JdbcSource:
    """A relational source read over JDBC; credentials go in ``properties``.

    Rows are fetched ``FETCH_SIZE`` at a time unless the properties say
    otherwise, so a large range is never held in memory whole.
    """

    needs_split = True
    FETCH_SIZE = "10000"

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None, quote: str | None = None):
        self.spark = spark
        self.url = url
        self.properties = {"fetchsize": self.FETCH_SIZE, **(properties or {})}
        if url.startswith("jdbc:mysql:"):
            # Without cursors this driver reads a whole result at once, whatever the fetch size.
            self.properties.setdefault("useCursorFetch", "true")
        self.quote = quote or ("`" if url.startswith("jdbc:mysql:") else '"')

    def ident(self, name: str) -> str:
        q = self.quote
        return ".".join(f"{q}{part.replace(q, q + q)}{q}" for part in name.split("."))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.ident(table), properties=self.properties)

    def query(self, sql: str, **tables: str) -> DataFrame:
        text = sql.format(**{name: self.ident(table) for name, table in tables.items()})
        return self.spark.read.format("jdbc").option("url", self.url).option("query", text).options(**self.properties).load()

    def bounds(self, table: str, column: str) -> tuple:
        col = self.ident(column)
        row = self.query(f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {{t}}", t=table).first()
        return row[0], row[1]

    def column_type(self, table: str, column: str) -> T.DataType:
        return self.read(table).schema[column].dataType

    def serial_read(self, table: str) -> DataFrame:
        return self.read(table)

    def read_where(self, table: str, predicates: list[str]) -> DataFrame:
        """The rows that meet any of ``predicates``, each read by a query of its own."""
        return self.spark.read.jdbc(self.url, self.ident(table), predicates=predicates, properties=self.properties)

    def split_read(self, table: str, column: str, lo: int, hi: int, n: int) -> DataFrame:
        return self.read_between(table, column, range_cuts(lo, hi, n))

    def read_between(self, table: str, column: str, cuts: Sequence) -> DataFrame:
        bounds = [None, *map(self.literal, cuts), None]
        return self.read_where(table, [_sql_range(self.ident(column), a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])

    def literal(self, value) -> str:
        """A cut point as the database writes it."""
        if isinstance(value, (int, decimal.Decimal)):
            return format(value, "f") if isinstance(value, decimal.Decimal) else str(value)
        text = value.isoformat() if isinstance(value, datetime.date) else str(value)
        if self.url.startswith("jdbc:mysql:"):
            text = text.replace("\\", "\\\\")  # a backslash escapes the next character there
        return "'" + text.replace("'", "''") + "'"

    def value_cuts(self, table: str, column: str, n: int) -> list:
        """Cut points between ``n`` runs of equally many rows in the database's own order, which the ranges then follow."""
        found = self.query(VALUE_CUTS_SQL.format(column=self.ident(column), n=n, table="{table}"), table=table).collect()
        return list(dict.fromkeys(row[0] for row in found))[1:]


VALUE_CUTS_SQL = """
SELECT MIN(v) AS cut FROM (SELECT {column} AS v, NTILE({n}) OVER (ORDER BY {column}) AS part FROM {table} WHERE {column} IS NOT NULL) runs
GROUP BY part ORDER BY part
"""

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def table_scan(source, table: str) -> DataFrame:
    """One serial read of a whole source table."""
    return source.serial_read(table)


def query_scan(source, sql: str, **tables: str) -> DataFrame:
    """A SELECT evaluated by the source; ``{name}`` placeholders name source tables."""
    return source.query(sql, **tables)


def range_scan(source, table: str, column: str | None, n: int) -> DataFrame:
    """Read ``table`` in ``n`` equal-width ranges of ``column`` between its bounds.

    Falls back to a serial read, with a warning, when there is no split
    column, the column is not integral, or the table is empty.  A missing
    table or column raises.
    """
    if not column:
        log.warning("no split column for %s; reading it without a split", table)
        return source.serial_read(table)
    dtype = source.column_type(table, column)
    if not isinstance(dtype, INTEGRAL):
        log.warning("split column %s of %s is %s, not integral; reading serially", column, table, dtype.simpleString())
        return source.serial_read(table)
    lo, hi = source.bounds(table, column)
    if lo is None or hi is None:
        log.warning("no bounds for %s.%s (empty table); reading serially", table, column)
        return source.serial_read(table)
    return source.split_read(table, column, int(lo), int(hi), n)


def key_range_scan(source, table: str, keys: list[str], n: int) -> DataFrame:
    """:func:`range_scan` on the first column of the table's primary key."""
    return range_scan(source, table, keys[0] if keys else None, n)


def _range_number(name: str, ranges: Sequence[tuple[int, int]], first: int = 0) -> str:
    """SQL for the number of the range that a value is in, found by halving: few comparisons a row, however many ranges."""
    if len(ranges) == 1:
        return str(first)
    half = len(ranges) // 2
    below, above = _range_number(name, ranges[:half], first), _range_number(name, ranges[half:], first + half)
    return f"CASE WHEN {name} < {ranges[half][0]} THEN {below} ELSE {above} END"


def _counts(source, table: str, column: str):
    """A function that has the source count the rows of many ranges in one query."""
    name = source.ident(column)

    def count_rows(ranges: Sequence[tuple[int, int]]) -> list[int]:
        # Ranges that follow each other are one condition.
        runs: list[list[int]] = []
        for first, end in ranges:
            if runs and runs[-1][1] == first:
                runs[-1][1] = end
            else:
                runs.append([first, end])
        inside = " OR ".join(f"({name} >= {first} AND {name} < {end})" for first, end in runs)
        sql = f"SELECT part, COUNT(*) AS n FROM (SELECT {_range_number(name, ranges)} AS part FROM {{table}} WHERE {inside}) counted GROUP BY part"
        found = {int(row[0]): int(row[1]) for row in source.query(sql, table=table).collect()}
        return [found.get(i, 0) for i in range(len(ranges))]

    return count_rows


def even_cuts(source, table: str, column: str, n: int) -> list:
    """At most ``n - 1`` cut points that give ranges of about equally many rows, whatever the gaps between keys.

    Whole numbers are counted by ranges, which an index answers; text, dates
    and decimals are cut at quantiles of their order.  Other types have none.
    """
    dtype = source.column_type(table, column)
    if isinstance(dtype, INTEGRAL):
        lo, hi = source.bounds(table, column)
        return [r.first for r in even_integer_ranges(_counts(source, table, column), int(lo), int(hi), n)[1:]] if lo is not None else []
    if isinstance(dtype, (T.StringType, T.DateType, T.DecimalType)):
        return source.value_cuts(table, column, n)
    log.warning("%s of %s is %s, which has no cut points", column, table, dtype.simpleString())
    return []


def even_range_scan(source, table: str, column: str, n: int) -> DataFrame:
    """``table`` read in up to ``n`` ranges of ``column`` that hold about equally many rows; NULLs come with the first."""
    return source.read_between(table, column, even_cuts(source, table, column, n))


CATALOG_COLUMNS_SQL = """
SELECT TABLE_CATALOG AS table_catalog, TABLE_SCHEMA AS table_schema, TABLE_NAME AS table_name,
       COLUMN_NAME AS column_name, ORDINAL_POSITION AS ordinal_position, COLUMN_DEFAULT AS column_default,
       IS_NULLABLE AS is_nullable, DATA_TYPE AS data_type, COLUMN_TYPE AS column_type, COLUMN_KEY AS column_key,
       EXTRA AS extra, COLUMN_COMMENT AS column_comment
FROM information_schema.COLUMNS
WHERE TABLE_SCHEMA IN ({databases})
"""


def read_catalog(source: JdbcSource, databases: list[str]) -> DataFrame:
    """The column catalog of a live MySQL source for the given databases, read by the source."""
    quoted = ", ".join("'" + db.replace("'", "''") + "'" for db in databases)
    text = CATALOG_COLUMNS_SQL.replace("{databases}", quoted)
    df = source.spark.read.format("jdbc").option("url", source.url).option("query", text).options(**source.properties).load()
    return df.withColumn("ordinal_position", F.col("ordinal_position").cast("long"))

"""Loads from the live sources that load specs name, instead of a snapshot folder.

A large table is read in ranges, one query each, while the source goes on
changing: some ranges show a change and others, read before it, don't.
:func:`load_while_changing` ends in one state nevertheless.  It notes where the
source's changes stand before the first range, and after the last one reads
again what has changed since, until nothing new comes.  The target is written
once, from all that was read.  Rows that the source deletes meanwhile are out of
reach: nothing is left of them to be read.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.operators.columns import require_keys
from snapkeep.operators.dedup import latest_per_key, split_null_keys
from snapkeep.plans import jobs
from snapkeep.plans.specs import LoadSpec
from snapkeep.sinks import keyed
from snapkeep.sources.relational import JdbcSource, read_catalog

log = logging.getLogger(__name__)

#: How often changes are read again before a load gives up on a source that never rests.
MOST_ROUNDS = 20
ROUND = "__round"


class Changes(Protocol):
    """What a source can say of its changes."""

    def position(self) -> Any:
        """Where its changes stand now."""

    def since(self, table: str, position: Any) -> DataFrame:
        """The present rows of all keys that changed after ``position``; others may be among them."""


@dataclass(frozen=True)
class ChangesByTime:
    """Changes found by a column that the database sets whenever it changes a row.

    ``margin_seconds`` covers transactions that were open when the position was
    noted: their rows bear an earlier time than the one at which they appear.
    """

    source: JdbcSource
    column: str
    margin_seconds: int = 600

    def position(self) -> datetime.datetime:
        return self.source.query("SELECT CURRENT_TIMESTAMP AS noted").first()[0]

    def since(self, table: str, position: datetime.datetime) -> DataFrame:
        first = (position - datetime.timedelta(seconds=self.margin_seconds)).strftime("%Y-%m-%d %H:%M:%S")
        return self.source.read_where(table, [f"{self.source.ident(self.column)} >= {self.source.literal(first)}"])


def load_while_changing(
    spark: SparkSession, spec: LoadSpec, source, changes: Changes, catalog: DataFrame, buckets: int = keyed.DEFAULT_BUCKETS
) -> keyed.KeyedTable:
    """Full refresh of the spec's target from a table that changes while it is read; equals its state after the last change.

    What is read is gathered beside the target, which is written once and
    replaced when it is complete.  Changes without a key are left out.
    """
    keys = [k.lower() for k in jobs.spec_keys(spec, catalog)]
    if not keys:
        raise ValueError(f"spec {spec.spec_id}: {spec.source_table} has no key")
    order = [c.lower() for c in spec.order_columns]
    position = changes.position()
    with ExitStack() as gathered:
        table = gathered.enter_context(keyed.staged_rows(spark, jobs.relational_rows(spec, source, catalog), spec.target))
        rounds: list[DataFrame] = []
        for _ in range(MOST_ROUNDS):
            before, position = position, changes.position()
            changed, _ = split_null_keys(jobs.converted_rows(spec, changes.since(spec.source_table, before), catalog), keys)
            changed = latest_per_key(changed, keys, order)
            rounds.append(gathered.enter_context(keyed.staged_rows(spark, changed, spec.target)))
            new = rounds[-1]
            if rounds[:-1]:
                new = new.subtract(latest_per_key(_numbered(rounds[:-1]), keys, [ROUND]).drop(ROUND).select(*new.columns))
            if new.isEmpty():
                break
        else:
            log.warning("%s still changed after %d rounds; its latest changes may be missing", spec.source_table, MOST_ROUNDS)
        rows = require_keys(_numbered([table, *rounds]), keys)
        # A key has a row per round at most, so rows can go to their buckets at once and be compared there.
        rows = rows.select(*keys, *[c for c in rows.columns if c not in keys]).repartition(buckets, *keys)
        return keyed.publish(spark, latest_per_key(rows, keys, [ROUND, *order]).drop(ROUND), spec.target, keys, buckets, aligned=True)


def _numbered(rounds: list[DataFrame]) -> DataFrame:
    """The rows of all rounds with the round's number: of a key's rows, that of the last round counts."""
    return reduce(DataFrame.union, [rows.withColumn(ROUND, F.lit(number)) for number, rows in enumerate(rounds)])


def load_from_database(
    spark: SparkSession,
    spec: LoadSpec,
    properties: Mapping[str, str] | None = None,
    buckets: int = keyed.DEFAULT_BUCKETS,
    changed_column: str | None = None,
) -> keyed.KeyedTable:
    """Full refresh of the spec's target from the database at its ``source_url``.

    The table is read in key ranges of about equally many rows and typed by the
    database's own column catalog.  ``properties`` hold the user, the password
    and driver options.  If the database notes the time of each change in
    ``changed_column``, changes made during the load are read as well.
    """
    if spec.source_kind != "jdbc":
        raise ValueError(f"spec {spec.spec_id} names a {spec.source_kind} source, not a database")
    source = JdbcSource(spark, spec.source_url, properties)
    catalog = read_catalog(source, [spec.source_table.split(".")[0]])
    if changed_column:
        return load_while_changing(spark, spec, source, ChangesByTime(source, changed_column), catalog, buckets)
    return jobs.load_relational_snapshot(spark, spec, source, catalog, buckets)

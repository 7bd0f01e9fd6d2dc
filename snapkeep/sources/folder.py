"""A folder of snapshot tables: source data, the column catalog and the load specs.

The folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``:
source tables as ``<database>_<table>``, the document export, the column
catalog ``src_columns`` and the load specs ``load_specs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapkeep.plans.specs import LoadSpec, read_specs
from snapkeep.sources.relational import SnapshotSource

CATALOG = "src_columns"
SPECS = "load_specs"


class SnapshotFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def catalog(self) -> DataFrame:
        return self.table(CATALOG)

    def specs(self) -> DataFrame:
        return self.table(SPECS)

    def spec(self, spec_id: int) -> LoadSpec:
        for spec in read_specs(self.specs()):
            if spec.spec_id == spec_id:
                return spec
        raise KeyError(f"no load spec {spec_id}")

    def source(self, spec: LoadSpec | None = None) -> SnapshotSource:
        """The relational source; a spec's data table holds its source table's rows."""
        tables = {spec.source_table: spec.data_table} if spec is not None and spec.data_table else {}
        return SnapshotSource(self.spark, self.root, tables)

    def lines(self, spec: LoadSpec) -> DataFrame:
        """The export lines of a document spec."""
        return self.table(spec.data_table)

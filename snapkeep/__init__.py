"""snapkeep: load snapshots of operational data into keyed warehouse tables with Spark.

Subpackages:

* :mod:`snapkeep.functions` - value conversions, the source type map, nested-value text;
* :mod:`snapkeep.operators` - catalog queries, normalization, column rules, dedup, profiles;
* :mod:`snapkeep.sources` - relational (JDBC or Parquet snapshot) and document sources;
* :mod:`snapkeep.sinks` - keyed, hash-bucketed tables with atomic publish and upsert;
* :mod:`snapkeep.plans` - load jobs, the run log, reports and jobs over a snapshot folder;
* :mod:`snapkeep.streaming` - streaming upserts into keyed tables.
"""

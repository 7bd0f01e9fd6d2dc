"""Value conversions, the source type map and nested-value rendering, as Spark expressions."""

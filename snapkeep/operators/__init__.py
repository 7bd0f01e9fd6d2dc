"""DataFrame operators: catalog queries, normalization, column rules, dedup and profiles."""

"""Structured Streaming upserts into keyed tables."""

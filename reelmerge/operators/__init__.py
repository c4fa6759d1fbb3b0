"""Keyed merges, deduplication and link operators over DataFrames."""

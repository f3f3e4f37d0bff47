"""Reusable DataFrame operators: dedup, ranking, spatial joins, text matching."""

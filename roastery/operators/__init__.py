"""Reusable DataFrame operators: lookups, ranking, sampling, merging, checks."""

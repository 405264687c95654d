"""Operators: DataFrame transforms over a registry snapshot (a mapping of table name to DataFrame)."""

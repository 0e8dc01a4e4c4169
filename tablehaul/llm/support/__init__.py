"""Shared text operator utilities: array helpers, document blocks, corpus-wide aggregations and connected components."""

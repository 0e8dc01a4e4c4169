"""Skew-tolerant distributed utilities: lookup joins, sorting, row numbering and graph traversal."""

"""Bulk table migration: scopes, definition rewrites, data transfers, result lists and audits."""

"""Database-style table and column statistics, computed over all rows."""

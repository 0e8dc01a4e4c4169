"""Prebuilt jobs for migrating a bank's transaction warehouse.

Each takes a session and ``sf_dir``, a directory with one ``<table>.parquet`` per input table, and returns a DataFrame.
Load and unload jobs write to a new directory under the cluster's shared checkpoint directory and return the data read
back from it. Each module has a companion ``<module>_sql`` that defines its expected test results in DuckDB SQL.
"""

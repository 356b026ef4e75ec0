"""Predefined queries over a snapshot, a directory with one ``NAME.parquet`` per exported table.

Each query is a function of (spark, snapshot) that returns a DataFrame. Jobs that write run against their own sandbox
stores, so the snapshot is never modified. The ``*_sql`` modules produce the same results in DuckDB SQL.
"""

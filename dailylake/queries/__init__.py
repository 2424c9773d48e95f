"""Predefined queries and trial job runs over a *snapshot*: a directory of exported tables.

Every query takes `(spark, data_dir)` and returns a DataFrame; `catalog` lists them by name.
Snapshots are read-only; jobs write to a new directory in the shared scratch space. Most
modules have a companion `*_sql` module with equivalent queries in DuckDB SQL.
"""

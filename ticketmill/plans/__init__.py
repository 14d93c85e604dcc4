"""Predefined queries over a directory of tables.

Each query is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` holds the tables in
:data:`ticketmill.schemas.TABLES` as ``<name>.parquet``. Queries never modify ``data_dir``. Output
tables are written to ``warehouse_dir``, which defaults to the session's checkpoint directory.

Each query module has a matching ``*_sql`` module with an independent reference implementation in
DuckDB SQL. The tests compare their results.
"""

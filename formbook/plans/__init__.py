"""Predefined queries over a folder of input tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. The folder contains
``match_log.parquet`` and the other tables defined in ``formbook.sources.schemas``. Queries that
persist data write to a new path under the cluster's shared folder; call the underlying job directly
to set the output path.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as an
independent reference implementation.
"""

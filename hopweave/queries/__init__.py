"""Built-in queries over the standard dataset (see :mod:`hopweave.sources.tables`).

Each query takes ``(spark, data_dir)``. Queries that write tables or text also take a ``work_dir``,
which defaults to a scratch folder that is deleted at application exit.
Queries expressible in SQL have an equivalent ``*_SQL`` constant in the DuckDB dialect.
"""

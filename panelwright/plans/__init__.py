"""Batch jobs, with one module per subject area.

Each module has two kinds of function. *Steps* are DataFrame transformations that pass other columns through unchanged,
so they can be chained. *Jobs* take ``(spark, data_dir)``, read the input tables from that directory, run their steps
and return the result; jobs that write tables also take ``warehouse_dir``.

``<subject>_sql.py`` contains a reference implementation in plain DuckDB SQL. The tests validate each job against it.
"""

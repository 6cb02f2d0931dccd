"""Batch jobs.

Every job is called as ``job(spark, data, out=None, **options)`` and returns its result. See
:class:`tastekin.sources.workspace.Workspace` for ``data`` and ``out``; jobs that write no output
take no ``out``. Where a job's result can be expressed in SQL, the matching ``*_sql`` module
provides a plain DuckDB query that the tests use as a reference implementation.
"""

"""Predefined queries. Each is a function of ``(spark, data_dir)`` that passes input tables to operators and jobs.

Queries that write output also take ``out_dir``, which defaults to a new folder per run under ``spark.checkpoint.dir``.
Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

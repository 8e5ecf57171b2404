"""Whole queries and jobs, each taking ``(spark, tables_dir)`` and returning a DataFrame."""

"""Batch jobs and reports, with one package per subject area.

In each package, ``queries`` holds the ``(spark, data_dir)`` entry points that run a job on a directory of tables,
``sql`` holds the equivalent DuckDB SQL used by the tests, and the other modules hold the DataFrame transformations.
"""

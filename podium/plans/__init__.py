"""Batch jobs and reports that run against a directory of tables.

Each takes a SparkSession and ``data_dir`` and returns a DataFrame. Jobs that write tables also accept
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``sql`` directory contains DuckDB SQL reference implementations of the relational reports, used in tests.
"""

DEFAULT_COUNTRY = "USA"

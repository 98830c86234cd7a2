"""Batch jobs.

A job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that also write tables
take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each `*_sql` module holds reference queries for the matching job module, written in plain DuckDB SQL
and not designed to scale. The tests compare each job's output with its reference query.
"""

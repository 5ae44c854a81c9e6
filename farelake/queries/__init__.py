"""Entry points that run every job, report and model against a directory of source tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Those that publish tables
use a fresh lake under ``spark.checkpoint.dir``, so they can test a job on recorded deliveries
without touching a production lake. For jobs that replay history in batches, ``cut`` or ``cuts``
gives the cutoff timestamps between batches.

Each ``*_sql`` module defines equivalent DuckDB queries for its companion module over the same
tables. The tests use them as reference results.
"""

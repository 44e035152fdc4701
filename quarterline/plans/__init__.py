"""Idempotent batch jobs that read inputs and write warehouse tables.

Each job takes its `Warehouse`, inputs and run date as arguments and never uses the system clock to
decide what to process. Each has a companion `(spark, data_dir)` function that runs it on a data
directory in a scratch warehouse and returns its output.
"""

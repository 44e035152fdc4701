"""Read-only reports.

Each report has a function that takes DataFrames from any source, and a `(spark, data_dir)` wrapper
that runs it on a data directory. Reports that can be expressed in plain SQL have an equivalent
query with the same name in `sql/`.
"""

"""Read-only quality and consistency checks for the reports, results table and ingest log.

Each check is a function on DataFrames, followed by a query wrapper that takes `(spark, data_dir)`
and runs it on the tables in a data directory. Report file checks take (source_file, content) rows,
so they work on both a snapshot and the `scan_reports` output for a live bucket.
"""

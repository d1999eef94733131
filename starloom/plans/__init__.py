"""Jobs and queries of each workload.

Each module holds the transformations (functions of DataFrames) and, for
every query, a ``run_<query>(spark, tables_dir)`` entry point that reads the
input tables under ``tables_dir`` and returns the result DataFrame.
"""

"""Batch jobs for the warehouse.

Each job has two entry points. ``name(...)`` takes and returns DataFrames. ``run_name(spark,
data_dir)`` reads its inputs from a directory of Parquet tables; if the job writes output, it also
takes an ``output_dir``, which defaults to a new directory in the session's shared workspace.
"""

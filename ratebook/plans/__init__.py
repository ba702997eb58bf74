"""Batch jobs.

Each job is a function of DataFrames, with a ``run_NAME(spark, data_dir)`` entry point that runs it on a directory
of tables. Jobs that write output also take ``output_dir``, which defaults to a new directory on shared storage.
Where a job can be expressed in plain SQL, ``NAME.sql`` in the same directory is the reference it is tested against.
"""

"""The movie score study: jobs that bind the operators to the study's tables.

Every job is a function ``job(spark, data_dir) -> DataFrame`` over the Parquet
tables in ``data_dir``. The ``*_from`` functions take DataFrames instead, so
the jobs compose without re-reading or re-cleaning their inputs.
"""

"""Packaged jobs: each reads the workload's tables under a base folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir, ...)`` and reads the
tables it needs from ``base_dir`` (Parquet, one file or folder per table).
"""

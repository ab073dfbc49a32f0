"""Named queries over a data folder: each is a function of ``(spark, data_dir)``.

A data folder holds one Parquet table per pipeline stage; see :mod:`spendlens.plans.data_folder`.
Queries treat it as read-only. Those that run a job or write a table do so in a new folder under
``spark.checkpoint.dir`` and return the output read back from there.
"""

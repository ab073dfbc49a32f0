"""Operators that turn raw web pages and documents into training data for language models.

Documents are DataFrames with a bigint ``doc_id`` and a string ``text``. Null text is treated as empty.
Row-level scoring operators return their input with added columns, overwriting any of the same name.

Spark handles partitioning, shuffles and aggregation. Within a task, text is processed as NumPy arrays
in chunks of a few megabytes. Intermediate tables are written to ``spark.checkpoint.dir``.
"""

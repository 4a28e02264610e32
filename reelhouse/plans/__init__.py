"""The catalogue's jobs and queries, each a function of ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
"""

"""Query functions: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the input tables (``raw_orders.parquet``
and so on). The functions build lazy plans; nothing is collected.
"""

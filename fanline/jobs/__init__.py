"""Runnable jobs of (spark, data_dir) over the input tables, and SQL statements of their results."""

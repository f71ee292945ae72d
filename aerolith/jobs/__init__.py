"""Runnable jobs. Each takes ``(spark, root)``, where ``root`` is the folder
holding the raw input tables, and returns a DataFrame."""

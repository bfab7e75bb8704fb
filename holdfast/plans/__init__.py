"""Batch jobs for the churn workflow. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

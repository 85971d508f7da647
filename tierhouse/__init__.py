"""Incremental Bronze, Silver and Gold tables on partitioned Parquet, built with PySpark."""

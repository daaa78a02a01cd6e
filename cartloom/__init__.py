"""Retail analytics on Spark: from a shop's raw JSON pulls to tables, reports and predictions."""

__version__ = "0.1.0"

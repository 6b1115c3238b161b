"""Dividend analytics on Apache Spark, from raw vendor responses to validated marts and signals."""

__version__ = "0.1.0"

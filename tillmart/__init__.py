"""Tillmart: batch loads, data marts, data tests and CDC for an online shop, on Apache Spark."""

__version__ = "0.2.0"

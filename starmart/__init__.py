"""Dimensional ETL and analytics for retail orders, built on Spark DataFrames."""

__version__ = "0.1.0"

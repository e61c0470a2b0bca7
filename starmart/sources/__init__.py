"""Readers for raw tables and writers for Parquet tables."""

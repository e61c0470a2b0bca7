"""Pipelines from source files through staging and the warehouse to published reports."""

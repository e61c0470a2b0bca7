"""Structured Streaming jobs for incoming files and the order update feed.

An order can be corrected weeks after it was placed, so the streams use no watermarks and never
drop late data. Spark may replay the last micro-batch after a restart, so every batch handler is
idempotent.
"""

"""Raw data profiling, cleansing rule audits and post-load validation."""

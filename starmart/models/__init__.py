"""Model-based estimates and suggestions. These are never written to the fact table."""

"""Domain-agnostic DataFrame operators for any star schema."""

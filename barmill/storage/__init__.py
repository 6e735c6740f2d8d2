"""Output storage with atomic writes."""

"""Extract, validate, store and analyse daily market bars with PySpark."""

"""Storage for bars and metrics: Parquet tables with atomic upserts, or a database."""

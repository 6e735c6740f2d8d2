"""The data quality gate for incoming bars, and audits of stored bars."""

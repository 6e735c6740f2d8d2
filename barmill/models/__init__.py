"""Statistical models fitted to the stored bars."""

"""Bar ingestion and export: vendor downloads, landed files and JSON records."""

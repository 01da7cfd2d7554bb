"""Generic log jobs: ingestion, decoding, archiving and data quality checks."""

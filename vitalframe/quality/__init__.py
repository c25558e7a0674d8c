"""Data quality checks, deduplication and resampling for raw readings."""

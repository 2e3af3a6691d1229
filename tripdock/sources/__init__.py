"""Data sources: Parquet inputs, landing zones, storage events and the upload archive."""

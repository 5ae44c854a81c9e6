"""Parquet table storage with atomic commits, so that readers never see a partial write."""

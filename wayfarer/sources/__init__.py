"""Readers for the raw inputs (JSON lines, CSV, Parquet) and writers of typed tables."""

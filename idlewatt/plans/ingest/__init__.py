"""Ingestion jobs and data quality checks for the raw table."""

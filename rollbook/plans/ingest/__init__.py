"""Ingestion pipeline from workbooks to CSV extracts to published snapshots, with reports for each stage."""

"""Batch jobs: extract, transform, load, the end-to-end ETL run and the dashboard refresh."""

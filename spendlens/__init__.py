"""Spark jobs that turn purchase-order exports into an audited order table and spend analytics."""

__version__ = "1.0.0"

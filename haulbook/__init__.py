"""Freight billing on Spark: ticket ingestion, pricing, statements, reports and audits."""

__version__ = "0.1.0"

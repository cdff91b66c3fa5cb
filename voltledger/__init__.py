"""Ingestion, marts and analytics for electric-vehicle charging sessions, on Apache Spark."""

__version__ = "0.1.0"

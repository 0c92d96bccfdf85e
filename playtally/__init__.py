"""Listening-history ingestion, charts and listener reports on Apache Spark."""

__version__ = "0.1.0"

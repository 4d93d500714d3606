"""Spark jobs for five-minute electricity telemetry: ingestion, data quality, marts, reports and streaming."""

__version__ = "0.1.0"

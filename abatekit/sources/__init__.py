"""Scans and sinks: table reads, raw text ingestion, archives, HTML and year partitions."""

from abatekit.sources.tables import read_table, TABLES

__all__ = ["read_table", "TABLES"]

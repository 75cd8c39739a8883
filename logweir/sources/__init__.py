"""Readers for log files, topics, archives and the fleet's Parquet tables."""

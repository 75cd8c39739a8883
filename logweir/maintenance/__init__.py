"""Batch jobs that backfill, correct and maintain stored tables."""

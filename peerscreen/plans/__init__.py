"""Batch jobs that read from and write to storage: screening runs, loads, maintenance and backfills."""

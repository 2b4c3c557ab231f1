"""Readers and writers for input tables, listing files, snapshots, stored tables and CSV reports."""

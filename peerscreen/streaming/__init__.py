"""Structured Streaming jobs that incrementally update stored tables as lookups and listing files arrive."""

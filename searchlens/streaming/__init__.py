"""Incremental jobs that process all available files, then stop."""

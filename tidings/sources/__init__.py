"""Readers and writers: stored tables, landed CSV files, API responses, sinks."""

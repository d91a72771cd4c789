"""Structured Streaming jobs that keep the article tables up to date."""

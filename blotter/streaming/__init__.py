"""Structured Streaming versions of curation and of the running reports."""

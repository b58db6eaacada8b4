"""Structured Streaming jobs over the posting and project-transaction feeds."""

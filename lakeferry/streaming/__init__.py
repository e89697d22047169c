"""Structured Streaming jobs that keep stored tables up to date despite late, duplicate and out-of-order rows."""

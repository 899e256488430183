"""Structured Streaming jobs over the operator's feeds."""

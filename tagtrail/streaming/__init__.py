"""Structured Streaming versions of the reports, kept current as inputs arrive."""

"""Structured Streaming versions of the month-to-date and conversion jobs."""

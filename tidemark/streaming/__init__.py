"""Structured Streaming versions of the capture and refresh-status jobs."""

"""Structured Streaming versions of the point, window and rectangle queries."""

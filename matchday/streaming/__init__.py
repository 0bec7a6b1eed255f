"""Structured Streaming versions of the loads and live views."""

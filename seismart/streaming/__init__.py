"""Streaming ingestion of newly landed feed lines."""

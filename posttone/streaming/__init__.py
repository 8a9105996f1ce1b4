"""Structured Streaming: ingestion, dashboards, prediction and capped streams."""

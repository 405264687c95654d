"""Structured Streaming jobs: report feeds, daily coverage and application intake."""

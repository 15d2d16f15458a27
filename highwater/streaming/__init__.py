"""Structured Streaming jobs that keep curated tables and reports current."""

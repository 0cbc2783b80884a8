"""Structured Streaming jobs that keep the cleaned tables current as data lands."""

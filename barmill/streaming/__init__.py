"""Structured Streaming jobs that update tables and monitors as data arrives."""

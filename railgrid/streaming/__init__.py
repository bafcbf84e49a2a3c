"""Structured Streaming loads and continuously maintained reports."""

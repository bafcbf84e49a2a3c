"""Queries over a feed: reports, checks, loads and analyses.

Every public query takes ``(spark, feed_dir, ...)`` and returns a lazy
DataFrame; nothing here creates a session.
"""

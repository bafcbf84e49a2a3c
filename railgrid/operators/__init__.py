"""Reusable relational building blocks over feed tables."""

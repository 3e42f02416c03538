"""Reusable DataFrame transformations that are independent of specific tables and paths."""

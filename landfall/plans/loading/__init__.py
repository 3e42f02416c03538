"""Validate landed files and load them into raw tables so downstream jobs do not have to reparse them."""

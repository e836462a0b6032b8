"""Readers and writers for tables, CSV folders, databases, models and policies."""

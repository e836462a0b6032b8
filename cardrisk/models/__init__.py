"""Boosted-tree models: representation, scoring and training on Spark."""

"""Wardhouse: a hospital data warehouse built and queried with PySpark."""

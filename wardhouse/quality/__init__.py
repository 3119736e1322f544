"""Data quality checks for invalid, missing, duplicate or implausible data in staging and the warehouse."""

"""Query, validate, rebuild and repair SCD Type 2 dimension history."""

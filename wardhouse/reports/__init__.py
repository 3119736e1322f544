"""Monitoring and business reports over the star schema."""

"""Measures, report pages and row-level security on top of the star schema."""

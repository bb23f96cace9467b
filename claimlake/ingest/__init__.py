"""Ingest a yearly CSV release into the three raw tables."""

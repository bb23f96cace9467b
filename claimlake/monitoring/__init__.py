"""Operational reports on query history, task history and table storage."""

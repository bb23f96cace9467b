"""A medical claims warehouse on Spark: ingestion, modelling, testing, syncing and reporting."""

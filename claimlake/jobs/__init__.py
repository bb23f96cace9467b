"""Batch jobs that publish the models: full build, daily run, refresh and write-audit-publish."""

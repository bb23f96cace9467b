"""Default parameters shared across jobs and reports."""

from datetime import datetime, timedelta

# Default data release year for jobs and reports.
RELEASE_YEAR = 2022

# Default reference time. Named queries take "now" as a parameter so results are reproducible.
REPORT_TIME = datetime(2024, 1, 20)
REPORT_DATE = REPORT_TIME.date()

# Retention period for time travel and restores, and the maximum lag for a change stream consumer.
RETENTION = timedelta(days=7)

"""Data quality expectations for raw claims, model tests and the quality gates that enforce them."""

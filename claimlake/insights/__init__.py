"""Benchmarks, networks, segments and predictions for detecting billing anomalies."""

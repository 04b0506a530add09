"""Diagnostics for data quality, estimate reliability and treatment effect heterogeneity."""

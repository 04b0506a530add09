"""Estimators for the causal effect of a campaign."""

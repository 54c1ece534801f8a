"""Analyses that evaluate the signal rules and the refresh policy."""

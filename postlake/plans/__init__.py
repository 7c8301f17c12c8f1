"""Analyses and audits: functions that take DataFrames and return a result DataFrame."""

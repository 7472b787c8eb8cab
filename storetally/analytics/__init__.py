"""Analyses and audits built on the operators. They take DataFrames and do not write to tables."""

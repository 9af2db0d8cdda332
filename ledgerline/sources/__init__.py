"""Readers for the input tables and for headed statement CSV files."""

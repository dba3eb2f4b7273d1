"""Readers that load files and databases into DataFrames with explicit schemas."""

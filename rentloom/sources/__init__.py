"""Readers for the input tables, CSV files and map layers."""

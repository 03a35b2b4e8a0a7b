"""Readers for wide CSV files and for CSV text held in a table column."""

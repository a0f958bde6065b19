"""Readers and writers for delimited text, uploaded CSV files and catalog tables."""

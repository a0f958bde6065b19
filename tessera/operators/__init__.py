"""Reusable DataFrame operators: counts, statistics, histograms, ranks and lookups."""

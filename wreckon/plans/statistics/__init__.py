"""Counts, rates and frequent patterns."""

"""The eight crash report analyses and their supporting metrics."""

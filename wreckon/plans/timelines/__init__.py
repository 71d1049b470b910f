"""Time-based crash analyses: trends, histories and crash sequences."""

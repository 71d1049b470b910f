"""Domain-independent DataFrame operators, designed to tolerate skew on any key."""

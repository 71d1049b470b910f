"""Quick estimates and samples, for questions that do not need an exact answer."""

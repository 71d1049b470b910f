"""Record-level listings for reviewing individual cases."""

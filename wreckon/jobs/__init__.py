"""Batch jobs that write tables and files. Each is safe to rerun after an interruption.

Queries write under their `output_dir`. If none is given, they write to a scratch directory that
exists for the lifetime of the application.
"""

"""Whole jobs: each function takes (spark, base) where ``base`` is the
folder holding the input tables, and returns the job's result DataFrame."""

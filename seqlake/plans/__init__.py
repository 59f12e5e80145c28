"""Whole jobs and per-query entry points taking (spark, data_folder)."""

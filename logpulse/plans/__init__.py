"""Batch pipelines: access-log formatting, cleaning, quarantine and rankings; click parsing and counts."""

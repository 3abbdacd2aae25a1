"""Standalone queries for each step of the load and the views.

Use these to inspect intermediate results when debugging an unexpected value in a report.
"""

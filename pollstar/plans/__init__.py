"""End-to-end jobs: analyses over the star, raw-export reports and loads.

Each job has a DataFrame-level function and a ``run_*`` wrapper that takes a
session and the folder holding the tables.
"""

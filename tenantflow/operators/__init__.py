"""Reusable DataFrame -> DataFrame operators, free of domain names.

Each operator takes column names as arguments so that the reports can compose
them; all of them are plain DataFrame code that Catalyst optimizes.
"""

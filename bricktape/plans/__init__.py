"""Analyses of the cleaned tables, implemented as DataFrame transformations."""

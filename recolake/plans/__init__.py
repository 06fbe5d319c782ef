"""Recommender logic, implemented as DataFrame transformations."""

"""Complaint models, defined as lazy DataFrame transformations. Nothing in this package persists data."""

"""Analytical reports built on the complaint models.

Reports take model DataFrames, either computed on the fly or read from the warehouse. "Described" complaints
are denormalized with the borough name and the complaint type's category and flags; see `civicmill.models.star`.
"""

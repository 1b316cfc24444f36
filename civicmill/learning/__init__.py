"""Spark MLlib models trained on complaint data and evaluated on held-out rows."""

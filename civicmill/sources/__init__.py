"""Data sources and storage: the paginated source, the landing zone and the warehouse."""

"""Schema enforcement, data quality checks, profiling and audits."""

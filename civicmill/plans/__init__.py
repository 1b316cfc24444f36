"""Batch jobs that read and update the warehouse. Each is idempotent and safe to restart."""

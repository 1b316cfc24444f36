"""Structured Streaming jobs that update warehouse tables as files and loads arrive.

Every job checkpoints to the warehouse and resumes from its checkpoint. By default it processes the available
data and stops, which suits scheduled runs; given an ``interval`` it keeps running.
"""

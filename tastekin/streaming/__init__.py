"""Streaming jobs that incrementally update stored tables.

They are called like the batch jobs. Each call processes all available input and returns the updated
table; the next call with the same ``out`` resumes from the checkpoint. There are no watermarks:
late rows are never dropped, and results do not depend on row order or batch boundaries.
"""

"""Structured Streaming jobs: trip counts and trip cleaning over landing files,
and the incremental indicator fact load."""

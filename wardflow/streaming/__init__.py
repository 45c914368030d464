"""Structured Streaming jobs over landed encounter rows.

Each job takes a streaming DataFrame of raw landed rows (all-string source
columns plus ``source_file`` and ``landed_at``), a checkpoint folder for its
progress and state, and an output location.  Restarting from the same
checkpoint neither loses nor repeats input.
"""

"""Composed jobs: silver, the batch run, summaries to files, incremental loads."""

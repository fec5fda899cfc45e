"""Structured Streaming versions of the curation job and its running reports.

Streams read landed files as they arrive, keep their progress and any
aggregation state in a checkpoint folder, and write through sinks that make
a restart from the checkpoint neither lose nor repeat rows.
"""

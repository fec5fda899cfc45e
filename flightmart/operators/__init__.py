"""Reusable DataFrame operators: dimension enrichment, id assignment and
data-quality checks. They take column names as arguments and work on any
fact table, not only flights."""

"""Exact joins, ranks, running totals and medians for heavily skewed data.

Window functions and exact percentiles process each group in a single task, which cannot hold a
large industry or a hot ticker. These utilities are domain-agnostic.
"""

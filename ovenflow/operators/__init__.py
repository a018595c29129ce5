"""Reusable DataFrame operators: sales measures, ranking, shares, quality rules, sketches."""

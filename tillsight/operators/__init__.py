"""Reusable DataFrame operators: customer aggregates, global ranks, percentiles, splits and metrics."""

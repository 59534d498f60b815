"""Reusable DataFrame operators: enrichment, per-account pre-aggregation, checks, top-k."""

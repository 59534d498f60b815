"""Continuously maintained views over a ledger that arrives as a stream."""

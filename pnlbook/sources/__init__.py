"""Declared table schemas, the input book and the snapshot store."""

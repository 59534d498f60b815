"""The reports: each function takes a Book and returns a lazy DataFrame."""

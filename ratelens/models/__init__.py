"""Splitting, encoding, fitting and comparing models of the approval rate."""

"""Readers for input tables and delivered files, and storage for results."""

"""Readers and writers for the input tables, CSV exports and stored results."""

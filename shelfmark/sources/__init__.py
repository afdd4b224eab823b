"""Readers of stored tables and parsers of raw import files and lookup answers."""

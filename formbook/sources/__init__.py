"""Readers and writers for input tables, CSV logs, exported artifacts and stored tables."""

"""Readers with declared schemas and writers for the stored tables."""

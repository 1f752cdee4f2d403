"""Readers, writers and declared schemas of the retail tables."""

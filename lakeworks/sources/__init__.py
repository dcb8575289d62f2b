"""Readers, writers and the shared directory for intermediate results."""

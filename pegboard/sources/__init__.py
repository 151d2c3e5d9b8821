"""Readers, writers and schema handling for the planning tables."""

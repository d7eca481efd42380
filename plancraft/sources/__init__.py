"""Readers for the planning tables and the import staging sources."""

"""Readers for input tables and raw extracts, and writers for job outputs."""

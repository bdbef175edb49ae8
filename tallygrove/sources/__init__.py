"""Readers for delimited text and zip archives, and catalog table management."""

"""Ingestion of delivered text files and zip uploads."""

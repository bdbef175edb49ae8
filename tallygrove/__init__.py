"""Spark jobs for a clinical-study registry and for fault detection from machine sensors."""

__version__ = "0.1.0"

"""Queries over machine sensor readings: profiling, data preparation, alarm rules and fault models."""

"""End-to-end jobs. Each takes its input locations and returns a report as a dict of named DataFrames."""

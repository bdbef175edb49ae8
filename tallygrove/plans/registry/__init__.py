"""Queries over the yearly snapshots of the study registry and the list of pharmaceutical companies."""

"""Incremental profile counts over files that keep arriving."""

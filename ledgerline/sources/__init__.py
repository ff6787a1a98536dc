"""Inputs: landed table readers, requested companies and month spine, export-response parsing."""

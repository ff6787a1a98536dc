"""Structured Streaming jobs: landing billing records as responses arrive, monthly totals kept current."""

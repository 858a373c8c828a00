"""Data sources: topics, stored tables and a synthetic event generator."""

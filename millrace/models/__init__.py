"""Models trained on the ingested data."""

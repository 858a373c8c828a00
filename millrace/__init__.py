"""Stream ingestion, windowed analytics and change replication on PySpark."""

__version__ = "0.1.0"

"""encore: a PySpark engine that turns landed music-service and tag API
responses into a duplicate-free play history, rankings, an artist-to-genre
dimension, player snapshots, audits and listening analytics."""

__version__ = "0.1.0"
